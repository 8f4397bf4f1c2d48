"""Licence expressions such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND ISC``."""

from __future__ import annotations

import re
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
LICENCE_CATEGORIES = (
    "public domain",
    "permissive",
    "weak copyleft",
    "copyleft",
    "restricted",
    "unknown",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, UNKNOWN = range(
    len(LICENCE_CATEGORIES)
)

# Category of each licence family, keyed by SPDX identifier prefix.
FAMILY_TO_CATEGORY = {
    **dict.fromkeys(
        ["0bsd", "cc0", "public-domain", "unlicense", "wtfpl"], PUBLIC_DOMAIN
    ),
    **dict.fromkeys("apache artistic bsd bsl cc-by isc mit zlib".split(), PERMISSIVE),
    **dict.fromkeys(["cddl", "epl", "lgpl", "mpl"], WEAK_COPYLEFT),
    **dict.fromkeys(["agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"], COPYLEFT),
    **dict.fromkeys(
        ["all-rights-reserved", "busl", "cc-by-nc", "cc-by-nd", "sspl"], RESTRICTED
    ),
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_RE = re.compile(
    rb"[ \t]*+([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.IGNORECASE
)
_FAMILY_RE = re.compile(
    f"({'|'.join(sorted(FAMILY_TO_CATEGORY, key=len, reverse=True))})(?:v?[0-9]|[^a-z]|$)"
)


class LicenceInfo(NamedTuple):
    """An expression's licence ``families`` and least restrictive valid category (``terms``)."""

    families: frozenset[str]
    terms: int


def _to_postfix(text: bytes, pos: int) -> tuple[list[str], int]:
    """Convert to postfix with the shunting-yard algorithm, stopping at the first invalid token.

    Returns the postfix tokens (empty if the expression is incomplete) and the end offset.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand, depth = True, 0

    def pop_operators(min_precedence: int) -> None:
        while (
            operator_stack and _PRECEDENCE.get(operator_stack[-1], 0) >= min_precedence
        ):
            output.append(operator_stack.pop())

    while match := _TOKEN_RE.match(text, pos):
        token = match[1].decode().lower()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            pop_operators(_PRECEDENCE[token])
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            pop_operators(1)
            operator_stack.pop()
            depth -= 1
        else:
            break
        pos = match.end()
    return [] if expects_operand or depth else output + operator_stack[::-1], pos


def _resolve_licence(operand: str | LicenceInfo) -> LicenceInfo:
    if isinstance(operand, LicenceInfo):
        return operand
    family = match[1] if (match := _FAMILY_RE.match(operand)) else "other"
    return LicenceInfo(frozenset([family]), FAMILY_TO_CATEGORY.get(family, UNKNOWN))


def evaluate_expression(text: bytes, start: int = 0) -> tuple[LicenceInfo | None, int]:
    """Evaluate the expression at ``start``; return the result (``None`` if malformed) and end offset.

    WITH has the highest precedence and downgrades copyleft to weak copyleft. AND takes the more
    restrictive category of its operands. OR has the lowest precedence and takes the less
    restrictive one.
    """
    tokens, end = _to_postfix(text, start)
    stack: list[str | LicenceInfo] = []
    for token in tokens:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right = stack.pop()
        left = _resolve_licence(stack.pop())
        if token != "with":
            right = _resolve_licence(right)
            combine = max if token == "and" else min
            stack.append(
                LicenceInfo(
                    left.families | right.families, combine(left.terms, right.terms)
                )
            )
        elif isinstance(right, str):
            stack.append(
                left._replace(terms=WEAK_COPYLEFT) if left.terms == COPYLEFT else left
            )
        else:
            return None, end
    return _resolve_licence(stack[0]) if stack else None, end
