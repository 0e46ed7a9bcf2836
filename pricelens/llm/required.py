"""Strings that every match of a regular expression must contain."""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

#: A character class or a piece of a pattern with more readings than this counts as anything.
MOST_READINGS = 32
#: What can't be told apart here, such as look-arounds, back references and named groups.
OTHER = r"\(\?(?!i?:)|\\[1-9AbBGkpPQZz]"
TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\((?:\?i?:)?|[)|]|\{\d+(?:,\d*)?\}[?+]?|[?*+][?+]?|.", re.DOTALL)


class Piece(NamedTuple):
    """All strings a part of a pattern can match (None: too many), and some of which each match holds one."""

    exact: frozenset[str] | None
    needed: frozenset[str] | None


def _better(a: frozenset[str] | None, b: frozenset[str] | None) -> frozenset[str] | None:
    """The choice with fewer strings, then that with the longer shortest one; strings below three characters tell nothing."""
    usable = [x for x in (a, b) if x and min(map(len, x)) >= 3]
    return min(usable, key=lambda x: (len(x), -min(map(len, x))), default=None)


def _character(token: str) -> Piece:
    """One character, or a class without ranges; letters in lower case."""
    if token.startswith("[") and len(token) > 1:
        inside = token[1:-1]
        listed = re.sub(r"\\([^\w\s])", r"\1", inside) if not re.search(r"^\^|\\\w|.-.", inside) else ""
        exact = frozenset(listed.lower()) if 0 < len(listed) <= MOST_READINGS else None
    elif token.startswith("\\x"):
        exact = frozenset(chr(int(token[2:], 16)).lower())
    elif token.startswith("\\"):
        exact = None if token[1].isalnum() else frozenset(token[1])
    else:
        exact = {".": None, "^": frozenset([""]), "$": frozenset([""])}.get(token, frozenset(token.lower()))
    return Piece(exact, None)


def _repeated(piece: Piece, times: str) -> Piece:
    if times[0] == "?":
        return Piece(piece.exact and piece.exact | {""}, None)
    if times[0] == "*" or re.match(r"\{0+[,}]", times):
        return Piece(None, None)
    return Piece(None, _better(piece.exact, piece.needed))


def _alternatives(tokens: list[str]) -> Piece:
    """Read a pattern up to its closing bracket or its end, and remove what is read."""
    found = []
    whole, run, needed = frozenset([""]), frozenset([""]), None
    while True:
        token = tokens.pop(0) if tokens else ")"
        if token in (")", "|"):
            found.append(Piece(whole, needed))
            if token == ")":
                break
            whole, run, needed = frozenset([""]), frozenset([""]), None
            continue
        piece = _alternatives(tokens) if token.startswith("(") else _character(token)
        if tokens and re.match(r"[?*+]|\{\d", tokens[0]):
            piece = _repeated(piece, tokens.pop(0))
        if piece.exact and len(run) * len(piece.exact) <= MOST_READINGS:
            whole = whole and frozenset(map("".join, product(whole, piece.exact)))
            run = frozenset(map("".join, product(run, piece.exact)))
        else:  # what follows stands apart from what came before
            whole, run = None, piece.exact or frozenset([""])
        needed = _better(_better(needed, piece.needed), run)
    exact = None if any(p.exact is None for p in found) else frozenset().union(*(p.exact for p in found))
    parts = [_better(p.needed, p.exact) for p in found]
    return Piece(exact, None if None in parts else frozenset().union(*parts))


def required_strings(pattern: str) -> list[str]:
    """Lower-case strings of three or more characters, one of which each match holds in either case.

    Derived from the pattern's literals, alternatives, small character classes and
    optional parts.  Empty if there are none, or if the pattern has anything else.
    """
    if re.search(OTHER, pattern):
        return []
    found = _alternatives(TOKEN.findall(pattern))
    return sorted(_better(found.needed, found.exact) or ())
