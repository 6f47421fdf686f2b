"""Pure Python reference pseudonymizer: checks every substring between word boundaries against every PII type."""

import hashlib
import re
from contextlib import suppress
from datetime import date, datetime
from functools import cache

import xxhash

from hazeline.llm import personal_formats as tables

DATE_LAYOUTS = [
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%d.%m.%Y",
    "%B %d, %Y",
    "%B %d %Y",
    "%d %B %Y",
]


def keyed_shift(text, position, radix):
    seed = xxhash.xxh64_intdigest(
        hashlib.sha256(text.encode()).hexdigest().encode(), 42
    )
    unsigned = xxhash.xxh64_intdigest(position.to_bytes(4, "little"), seed)
    return (unsigned - (unsigned >> 63 << 64)) % radix


def feistel_encrypt(secret, digits, radices):
    state = list(map(int, digits))
    for round_no in range(10):
        round_input = "|".join(
            [
                secret,
                join_with_commas(radices),
                str(round_no),
                join_with_commas(state[1 - round_no % 2 :: 2]),
            ]
        )
        for i in range(round_no % 2, len(state), 2):
            state[i] = (state[i] + keyed_shift(round_input, i, radices[i])) % radices[i]
    return state


def join_with_commas(numbers):
    return ",".join(map(str, numbers))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def fill_layout(layout, *parts, slots=r"\d"):
    replacements = iter("".join(str(char) for part in parts for char in part))
    return re.sub(slots, lambda _: next(replacements), layout)


def luhn_checksum(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
    )


def iban_checksum(iban):
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def card(value, key):
    number = extract_digits(value)
    group_lengths = tuple(map(len, re.split("[ -]", value)))
    has_valid_grouping = group_lengths in [(4, 6, 4), (4, 6, 5)] or (
        group_lengths == (4,) * 4 and len(set(value[4::5])) == 1
    )
    if re.fullmatch(r"(2[2-7]|[3-6])[\d -]+", value) and (
        has_valid_grouping or re.fullmatch(r"\d{13,19}", value)
    ):
        if not luhn_checksum(number):
            payload = fill_layout(
                number[:-1],
                number[:2],
                feistel_encrypt(f"{key}|card", number[2:-1], [10] * (len(number) - 3)),
            )
            return fill_layout(value, payload, [-luhn_checksum(payload + "0") % 10])


def iban(value, key):
    compact = value.replace(" ", "")
    if re.fullmatch(r"[A-Z]{2}\d\d[A-Z\d]+", compact) and value in (
        compact,
        " ".join(re.findall(".{1,4}", compact)),
    ):
        if (
            compact[:2] in tables.IBAN_LENGTHS.get(len(compact), "")
            and iban_checksum(compact) == 1
        ):
            account = extract_digits(compact)[2:]
            encrypted = fill_layout(
                value,
                "00",
                feistel_encrypt(f"{key}|iban", account, [10] * len(account)),
            )
            return f"{encrypted[:2]}{98 - iban_checksum(encrypted):02d}{encrypted[4:]}"


def phone(value, key):
    secret = f"{key}|phone"
    number = extract_digits(value.replace("(0)", ""))
    if re.fullmatch(
        r"(\d{3}\)[ .-]?|(\+1\d|[2-9])\d\d[ .-])[2-9]\d\d[ .-]\d{4}|\+1[ .-]?\d{3}[2-9]\d{6}",
        value,
    ):
        first_digit_range = range(2, 10) if number[-10] >= "2" else range(2)
        offsets = [first_digit_range.start, 0, 0, 2] + [0] * 6
        radices = [len(first_digit_range), 10, 10, 8] + [10] * 6
        encrypted = feistel_encrypt(
            secret,
            [int(digit) - offset for digit, offset in zip(number[-10:], offsets)],
            radices,
        )
        return fill_layout(value, number[:-10], map(sum, zip(encrypted, offsets)))
    for (min_len, max_len), codes in (
        tables.PHONE_LENGTHS.items()
        if re.fullmatch(r"\+\d([ .()-]{0,2}\d)+", value)
        else ()
    ):
        for national in (
            number[len(code) :] for code in codes.split() if number.startswith(code)
        ):
            if min_len <= len(national) <= max_len and national[0] != "0":
                encrypted = feistel_encrypt(
                    secret, national[1:min_len], [10] * (min_len - 1)
                )
                tweak = secret + join_with_commas(
                    int(old) + new for old, new in zip(national[1:], encrypted)
                )
                suffix = [
                    (int(d) + keyed_shift(tweak, i, 10)) % 10
                    for i, d in enumerate(national[min_len:])
                ]
                return fill_layout(
                    value,
                    number[: 1 - len(national)],
                    encrypted,
                    suffix,
                    slots=r"(?!(?<=\()0\))\d",
                )


def social_security_number(value, key):
    areas = (
        [area for area in range(1, 900) if area != 666]
        if re.fullmatch(r"\d{3}-\d\d-\d{4}", value)
        else []
    )
    if areas and int(value[:3]) in areas and int(value[4:6]) and int(value[7:]):
        digits = [areas.index(int(value[:3])), int(value[4:6]) - 1, int(value[7:]) - 1]
        area, group, serial = feistel_encrypt(f"{key}|ssn", digits, [898, 99, 9999])
        return f"{areas[area]:03d}-{group + 1:02d}-{serial + 1:04d}"


def ip_address(value, key):
    if re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", value):
        octet_ranges = [
            [range(10), range(10, 100), range(100, 256)][len(octet) - 1]
            for octet in value.split(".")
        ]
        with suppress(ValueError):
            indices = [
                octet_range.index(int(octet))
                for octet_range, octet in zip(octet_ranges, value.split("."))
            ]
            encrypted = feistel_encrypt(
                f"{key}|ipv4", indices, list(map(len, octet_ranges))
            )
            return ".".join(
                str(octet_range[index])
                for octet_range, index in zip(octet_ranges, encrypted)
            )


def day(value, key):
    for layout in (
        DATE_LAYOUTS if re.fullmatch(r"\w+[ ./-]\w+(, |[ ./-])\d+", value) else ()
    ):
        with suppress(ValueError):
            parsed = datetime.strptime(value, layout)
            days = next(
                days
                for days in tables.day_equivalence_classes()
                if 100 * parsed.month + parsed.day in days
            )
            years = range(1904, 2100, 4) if days == [229] else range(1900, 2100)
            indices = [
                years.index(parsed.year),
                days.index(100 * parsed.month + parsed.day),
            ]
            year_index, day_index = feistel_encrypt(
                f"{key}|date", indices, [len(years), len(days)]
            )
            padded_fields = iter(
                re.findall(
                    r"\w+",
                    date(years[year_index], *divmod(days[day_index], 100)).strftime(
                        layout
                    ),
                )
            )
            return re.sub(
                r"\w+",
                lambda match: next(padded_fields)[
                    -len(match[0]) if match[0].isdigit() else 0 :
                ],
                value,
            )


def address_or_secret(value, key):
    patterns = [
        ("email", r"()([\w%+-]+(?:\.[\w%+-]+)*@\w[\w.-]*)(\.[A-Za-z]{2,})"),
        ("secret", r"((?:password|token) ?[=:] ?\"?)((?=\D*\d)[\w+/-]{8,})()"),
        ("secret", r"(AKIA|ghp_)([A-Za-z\d]{16,})()"),
    ]
    for pii_type, pattern in patterns:
        if match := re.fullmatch(pattern, value):
            code_points = [ord(char) for char in match[2] if char.isalnum()]
            offsets, radices = zip(
                *(
                    max(
                        alphabet
                        for alphabet in tables.alphabets()
                        if alphabet[0] <= code
                    )
                    for code in code_points
                )
            )
            encrypted = feistel_encrypt(
                f"{key}|{pii_type}",
                [code - offset for code, offset in zip(code_points, offsets)],
                radices,
            )
            return (
                match[1]
                + fill_layout(
                    match[2],
                    map(chr, map(sum, zip(offsets, encrypted))),
                    slots=r"[^\W_]",
                )
                + match[3]
            )


def reference_pseudonymize(text, key):
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    starts = {boundary.start() for boundary in re.finditer(r"(?<![A-Za-z\d])", text)}
    ends = [boundary.start() for boundary in re.finditer(r"(?![A-Za-z\d])", text)]

    @cache
    def maximize_coverage(start):
        """Return the maximum number of characters that matches can cover in text[start:], and the resulting text."""
        if start == len(text):
            return 0, ""
        candidates = [
            (
                end - start + maximize_coverage(end)[0],
                pseudonym + maximize_coverage(end)[1],
            )
            for pseudonymizer in (
                address_or_secret,
                iban,
                card,
                social_security_number,
                ip_address,
                phone,
                day,
            )
            for end in (ends if start in starts else ())
            if end > start and (pseudonym := pseudonymizer(text[start:end], key_digest))
        ]
        n_covered, suffix = maximize_coverage(start + 1)
        return max(
            [*candidates, (n_covered, text[start] + suffix)],
            key=lambda candidate: candidate[0],
        )

    return maximize_coverage(0)[1]
