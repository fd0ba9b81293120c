"""Iterative parser for JSON arrays of objects of any size or depth. Deep nesting overflows the stack in ``json``."""

import json
import re
from collections.abc import Iterator

STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
INTEGER = r"-?(?:0|[1-9][0-9]*+)"
TOKEN = re.compile(
    rf"[ \t\n\r]*+(?:(?P<string>{STRING})|(?P<integer>{INTEGER}(?![.eE]))"
    rf"|(?P<number>{INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)|(?P<boolean>true|false)|(?P<null>null)"
    r"|(?P<object>\{)|(?P<array>\[)|(?P<mark>.|\Z))",
    re.DOTALL,
)
CLOSING_BRACKETS = {"object": "}", "array": "]"}

# A (kind, text) pair.
Token = tuple[str, str]


def read_page(body: str) -> list[dict[str, Token]] | None:
    """Parse a page into records of (kind, text) fields, or None if malformed. Duplicate keys keep the last value."""
    records, key, nested_tokens = [], None, []
    try:
        for depth, kind, text in _iter_validated_tokens(body):
            if nested_tokens or depth == 2 and kind in CLOSING_BRACKETS:
                nested_tokens.append(text)
                if depth == 2 and kind == "mark":
                    records[-1][key], nested_tokens = (
                        "object" if text == "}" else "array",
                        "".join(nested_tokens),
                    ), []
            elif kind == "name":
                key = _decode_json_string(text)
            elif depth == 2 and kind != "mark":
                records[-1][key] = kind, (
                    _decode_json_string(text)
                    if kind == "string"
                    else "0" if text == "-0" else text
                )
            elif (depth, kind) == (1, "object"):
                records.append({})
            elif kind != "mark" and (depth, kind) != (0, "array"):
                return None
    except ValueError:
        return None
    return records


def _iter_validated_tokens(body: str) -> Iterator[tuple[int, str, str]]:
    """Yield each token's nesting depth, kind and text. Raise ValueError unless ``body`` is a single JSON value."""
    bracket_stack = []
    expected = "value"
    can_close = False
    for match in TOKEN.finditer(body):
        kind = match.lastgroup
        text = match[match.lastgroup]
        if can_close and not bracket_stack and not text:
            return
        if can_close and [text] == bracket_stack[-1:]:
            bracket_stack.pop()
            expected = ","
        elif expected == "value" and kind != "mark":
            expected = {"object": "name", "array": "value"}.get(kind, ",")
            can_close = True
        elif expected == "name" and kind == "string":
            kind, expected, can_close = "name", ":", False
        elif text == expected and bracket_stack:
            expected = "name" if (text, bracket_stack[-1]) == (",", "}") else "value"
            can_close = False
        else:
            raise ValueError(f"Expected {expected} at character {match.start()}")
        yield len(bracket_stack), kind, text
        if kind in CLOSING_BRACKETS:
            bracket_stack.append(CLOSING_BRACKETS[kind])


def _decode_json_string(text: str) -> str:
    # Replace unpaired surrogates with a question mark to match Spark.
    return json.loads(text).encode(errors="replace").decode()
