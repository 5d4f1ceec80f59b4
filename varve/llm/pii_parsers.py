"""PII parsers that expand an anchor to the boundaries of an identifier and validate it.

Each parser takes an ``Anchor`` and returns the offset it has consumed up to, along with any matched spans.
"""

import ipaddress
import string
from collections.abc import Callable
from typing import NamedTuple

DIGITS = string.digits

_ALPHANUMERIC = string.ascii_letters + DIGITS
_CARD_DIGITS = range(13, 20)
_PHONE_DIGITS = range(9, 16)
_LOCAL_PHONE_DIGITS = range(7, 16)
_IBAN_LENGTHS = range(15, 35)
# Common card number formats, as the number of digits per group.
_CARD_LAYOUTS = ((16,), (15,), (4, 4, 4, 4), (4, 6, 5))
_CUE_FILLERS = ("number", "no", "nr", "is")
_SPELLED_DOTS = (".", " [dot] ", "[dot]", " (dot) ", "(dot)")


class Span(NamedTuple):
    """A PII match at ``text[start:end]``."""

    kind: str
    start: int
    end: int


class Anchor(NamedTuple):
    """An anchor match at ``text[start:end]``. ``consumed`` is the offset the triggered parser has already reached."""

    text: str
    start: int
    end: int
    consumed: int


ParseResult = tuple[int, list[Span]]
CharPredicate = Callable[[str], bool]


def _one_of(characters: str) -> CharPredicate:
    return frozenset(characters).__contains__


_is_digit = _one_of(DIGITS)
_is_space = _one_of(" ")
_is_quote_or_space = _one_of("\"' ")
_is_local_part_char = _one_of(_ALPHANUMERIC + "._%+-")
_is_domain_label_char = _one_of(_ALPHANUMERIC + "-")
_is_phone_char = _one_of(DIGITS + " ().-")
_is_hex_or_colon = _one_of(string.hexdigits + ":")
_is_cue_separator = _one_of(" \t:=#.")


def email(anchor: Anchor) -> ParseResult:
    """Parse an ASCII email address: a local part, ``@``, and two or more dot-separated domain labels."""
    start = _scan_backward(
        anchor.text, anchor.start, anchor.consumed, _is_local_part_char
    )
    labels = _groups(anchor.text, anchor.end, _is_domain_label_char, (".",))
    if start == anchor.start or len(labels) < 2:
        return anchor.consumed, []
    return labels[-1].stop, [Span("email", start, labels[-1].stop)]


def international_email(anchor: Anchor) -> ParseResult:
    """Parse an email address with non-ASCII cased letters, which ``email`` misses or only partially matches."""
    text = anchor.text
    start = _scan_backward(
        text,
        anchor.start,
        anchor.consumed,
        lambda char: _is_local_part_char(char) or _is_cased(char),
    )
    labels = _groups(
        text,
        anchor.end,
        lambda char: _is_domain_label_char(char) or _is_cased(char),
        (".",),
    )
    if start == anchor.start or len(labels) < 2:
        return anchor.consumed, []
    end = labels[-1].stop
    return _make_parse_result(
        Span("other_email", start, end), not text[start:end].isascii()
    )


def spelled_email(anchor: Anchor) -> ParseResult:
    """Parse an obfuscated email address such as ``name [at] host [dot] org``."""
    text = anchor.text
    local_part_end = _scan_backward(text, anchor.start, anchor.consumed, _is_space)
    start = _scan_backward(text, local_part_end, anchor.consumed, _is_local_part_char)
    labels = _groups(
        text,
        _scan_forward(text, anchor.end, _is_space),
        _is_domain_label_char,
        _SPELLED_DOTS,
    )
    if start == local_part_end or len(labels) < 2:
        return anchor.consumed, []
    return _make_parse_result(
        Span("other_email", start, labels[-1].stop), text[labels[-1]].isalpha()
    )


def ipv4(anchor: Anchor) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    parts = _groups(anchor.text, anchor.start, _is_digit, (".",), most=4)
    if len(parts) < 4:
        return parts[0].stop, []
    octets = [anchor.text[part].lstrip("0") for part in parts]
    is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return _make_parse_result(Span("ip", anchor.start, parts[-1].stop), is_valid)


def card(anchor: Anchor) -> ParseResult:
    """Parse a Luhn-valid card number of 13 to 19 digits, optionally separated by single spaces or hyphens.

    An invalid run may contain a card next to other numbers, so subranges in a common card format are checked too.
    """
    text = anchor.text
    groups = _groups(text, anchor.start, _is_digit, (" ", "-"))
    digits = [text[group] for group in groups]
    end = groups[-1].stop
    sizes = tuple(map(len, digits))
    if sum(sizes) in _CARD_DIGITS and _passes_luhn("".join(digits)):
        return end, [Span("card", anchor.start, end)]
    return end, [
        Span("other_card", groups[first].start, groups[first + len(layout) - 1].stop)
        for first in range(len(groups))
        for layout in _CARD_LAYOUTS
        if sizes[first : first + len(layout)] == layout
        and _passes_luhn("".join(digits[first : first + len(layout)]))
    ]


def phone(anchor: Anchor) -> ParseResult:
    """Parse ``+`` and 9 to 15 digits. For a longer run, match the shortest valid prefix followed by a space."""
    text = anchor.text
    digit_positions = _phone_digit_positions(text, anchor.end)
    if not digit_positions or digit_positions[0] != anchor.end:
        return anchor.end, []
    end = digit_positions[-1] + 1
    if len(digit_positions) in _PHONE_DIGITS:
        return end, [Span("phone", anchor.start, end)]
    prefix_ends = [
        pos + 1
        for pos in digit_positions[_PHONE_DIGITS[0] - 1 : _PHONE_DIGITS[-1]]
        if text[pos + 1] == " "
    ]
    return end, [
        Span("other_phone", anchor.start, prefix_end) for prefix_end in prefix_ends[:1]
    ]


def cued_phone(anchor: Anchor) -> ParseResult:
    """Parse a phone number without a country code after a keyword such as ``tel:``."""
    start = _find_value_start(anchor)
    digit_positions = (
        [] if start is None else _phone_digit_positions(anchor.text, start)
    )
    if not digit_positions:
        return anchor.consumed, []
    return _make_parse_result(
        Span("other_phone", start, digit_positions[-1] + 1),
        len(digit_positions) in _LOCAL_PHONE_DIGITS,
    )


def colon_address(anchor: Anchor) -> ParseResult:
    """Parse a MAC address, or an IPv6 address with three or more groups, delimited by word boundaries."""
    text = anchor.text
    start = _scan_backward(text, anchor.start, anchor.consumed, _is_hex_or_colon)
    if text[start - 1 : start].isalnum():
        return anchor.end, []
    end = _scan_forward(text, anchor.end, _is_hex_or_colon)
    groups = text[start:end].split(":")
    if sum(map(bool, groups)) < 3 or text[end : end + 1].isalnum():
        return end, []
    if list(map(len, groups)) == [2] * 6:
        return end, [Span("mac", start, end)]
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return end, []
    return end, [Span("ipv6", start, end)]


def url_login(anchor: Anchor) -> ParseResult:
    """Parse the credentials (username and password) between a URL's scheme and host."""
    end = _scan_forward(
        anchor.text,
        anchor.end,
        lambda char: char not in '/?#<>"' and not char.isspace(),
    )
    at_sign = anchor.text.rfind("@", anchor.end, end)
    return end, [Span("login", anchor.end, at_sign)] if at_sign > anchor.end else []


def iban(anchor: Anchor) -> ParseResult:
    """Parse a compact or space-separated IBAN after its keyword and validate the mod-97 checksum."""
    text = anchor.text
    start = _find_value_start(anchor)
    groups = (
        []
        if start is None
        else _groups(text, start, _one_of(_ALPHANUMERIC), (" ",), most=9)
    )
    while groups:
        code = "".join(text[group] for group in groups)
        if len(code) in _IBAN_LENGTHS and code[:2].isalpha() and code[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97
                == 1
            ):
                return groups[-1].stop, [Span("iban", start, groups[-1].stop)]
        groups.pop()
    return anchor.consumed, []


def account(anchor: Anchor) -> ParseResult:
    """Parse an identifier with six or more digits after a keyword such as ``account no.``."""
    start = _find_value_start(anchor)
    if start is None:
        return anchor.consumed, []
    end = _scan_forward(anchor.text, start, _is_domain_label_char)
    return _make_parse_result(
        Span("account", start, end), sum(map(_is_digit, anchor.text[start:end])) >= 6
    )


def secret(anchor: Anchor) -> ParseResult:
    """Parse a value of 8 or more characters, with both letters and digits, assigned to a key such as ``password``."""
    text = anchor.text
    operator_pos = _scan_forward(text, anchor.end, _is_quote_or_space)
    if not text.startswith(("=", ":"), operator_pos):
        return anchor.consumed, []
    start = _scan_forward(text, operator_pos + 1, _is_quote_or_space)
    end = _scan_forward(
        text, start, lambda char: char not in "\"',;&" and not char.isspace()
    )
    value = text[start:end]
    has_letters_and_digits = any(map(str.isalpha, value)) and any(map(_is_digit, value))
    return _make_parse_result(
        Span("secret", start, end), len(value) >= 8 and has_letters_and_digits
    )


def access_key(anchor: Anchor) -> ParseResult:
    """Parse an access key: a known prefix at a word boundary, then 16 or more characters, not all lowercase letters."""
    text = anchor.text
    end = _scan_forward(text, anchor.end, _one_of(_ALPHANUMERIC + "_-"))
    suffix = text[anchor.end : end]
    looks_random = len(suffix) >= 16 and not (suffix.isalpha() and suffix.islower())
    at_word_boundary = not text[anchor.start - 1 : anchor.start].isalnum()
    return _make_parse_result(
        Span("secret", anchor.start, end), looks_random and at_word_boundary
    )


def _make_parse_result(span: Span, is_valid: bool) -> ParseResult:
    return span.end, [span] if is_valid else []


def _scan_forward(text: str, pos: int, predicate: CharPredicate) -> int:
    while pos < len(text) and predicate(text[pos]):
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, min_pos: int, predicate: CharPredicate) -> int:
    while pos > min_pos and predicate(text[pos - 1]):
        pos -= 1
    return pos


def _groups(
    text: str,
    pos: int,
    predicate: CharPredicate,
    separators: tuple[str, ...],
    most: int | None = None,
) -> list[slice]:
    """Return consecutive runs of matching characters starting at ``pos``, with exactly one separator between runs."""
    groups: list[slice] = []
    while len(groups) != most and (end := _scan_forward(text, pos, predicate)) > pos:
        groups.append(slice(pos, end))
        pos = end + next(
            (len(sep) for sep in separators if text.startswith(sep, end)), 0
        )
    return groups


def _find_value_start(anchor: Anchor) -> int | None:
    """Return the offset after a keyword and fillers like ``number``, or None if the keyword is inside a longer word."""
    text = anchor.text
    pos = _scan_forward(text, anchor.end, _is_cue_separator)
    if pos == anchor.end or text[anchor.start - 1 : anchor.start].isalpha():
        return None
    while text[
        pos : (end := _scan_forward(text, pos, str.isalpha))
    ].lower() in _CUE_FILLERS and _is_cue_separator(text[end : end + 1]):
        pos = _scan_forward(text, end, _is_cue_separator)
    return pos


def _phone_digit_positions(text: str, start: int) -> list[int]:
    return [
        pos
        for pos in range(start, _scan_forward(text, start, _is_phone_char))
        if _is_digit(text[pos])
    ]


def _is_cased(char: str) -> bool:
    return char.islower() or char.isupper()


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
