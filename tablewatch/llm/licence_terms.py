"""Licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re

#: What a licence asks of its users, from least to most. Licences that aren't
#: known here stand at -1: they never hide what another one asks.
TERMS = ("permissive", "weak copyleft", "copyleft", "restricted", "unknown")
#: First words of licence identifiers, by their terms.
FAMILIES = {
    word: place for place, words in enumerate((
        "0bsd afl apache artistic beerware blueoak bsd bsl cc0 curl ecl hpnd isc mit ncsa ntp openssl postgresql psf public python "
        "unicode unlicense upl vim w3c wtfpl x11 zlib zpl",
        "cddl cpl epl ipl lgpl mpl ms odbl ofl",
        "agpl cecill eupl gfdl gpl osl",
        "busl elastic reserved sspl",
    )) for word in words.split()
}
#: How tightly each operator binds.
BINDING = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"\s*([()]|[a-z0-9.+:-]+)")


def postfix(text: str) -> list[str] | None:
    """The lower-case expression with operators after their operands (by the
    shunting-yard algorithm), or ``None`` where it is malformed.

    Reading stops at the first sign that no expression has, so a comment may
    end the line.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand, at = False, 0
    while m := TOKEN.match(text, at):
        token, at = m[1], m.end()
        if token == "(":
            if operand:
                return None
            waiting.append(token)
        elif token == ")":
            if not operand:
                return None
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif token in BINDING:
            if not operand:
                return None
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand = False
        elif operand:
            break  # words after a finished expression
        else:
            out.append(token)
            operand = True
    if not operand or "(" in waiting:
        return None
    return out + waiting[::-1]


def terms_of(licence: str) -> int:
    """Place in TERMS of one licence identifier."""
    if "-nc" in licence or "-nd" in licence:
        return 3
    if licence.startswith("cc-by"):
        return 1 if "-sa" in licence else 0
    return FAMILIES.get(re.split(r"[-+]", licence)[0], -1)


def evaluate(expression: list[str]) -> tuple[int, list[str]]:
    """The terms that a postfix expression comes to, and its licences.

    ``and`` asks for both sides' terms, ``or`` leaves the choice of the
    milder known one, and an exception (``with``) softens copyleft to its weak
    form.
    """
    stack: list[tuple[int, list[str]]] = []
    for token in expression:
        if token not in BINDING:
            stack.append((terms_of(token), [token]))
            continue
        (b, right), (a, left) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((1 if a == 2 else a, left))
        else:
            milder = min(a, b) if min(a, b) >= 0 else max(a, b)
            stack.append((max(a, b) if token == "and" else milder, left + right))
    return stack[0]
