"""Replacing personal data in texts by keyed pseudonyms of the same format.

Card, account and phone numbers, social security numbers, network and mail
addresses, access tokens and dates are found by pattern and validated. What is
valid goes through a Feistel network, a keyed permutation of all values of its
format: a card number becomes another valid card number, a date another date.
Equal values get equal pseudonyms in every document, so records stay linked,
and different values of one format get different ones.

Everything is a DataFrame expression: a text is cut at its matches, each match
is permuted, and the pieces are joined again.
"""

from __future__ import annotations

import secrets
import warnings

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import read_table

KEY_CONF = "spark.skyledger.pseudonymSecret"  # Spark keeps settings with "secret" in their names out of its logs
ROUNDS = 8
_DIGITS = "0123456789"
_HEX = "0123456789abcdef"
_NAME = "abcdefghijklmnopqrstuvwxyz0123456789"
#: Letters of other alphabets that stay within theirs.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿßœšž"
_GREEK = "αβγδεζηθικλμνξοπρστυφχψω"
_CYRILLIC = "абвгдежзийклмнопрстуфхцчшщъыьэюяёєії"
_SECRET = "__pseudonym_secret"
_FIRST_DAY, _DAY_HALVES = "1900-01-01", (270, 271)  # up to the year 2100

_MAIL = r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
_TOKEN = r"(?<![\p{L}\d])[0-9a-fA-F]{32,64}(?![\p{L}\d])"
_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
_DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![./-]?\d)"
#: Country codes of phone numbers; all others have three digits.
_COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
_PHONE = "|".join((
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\d+])\+(?:33[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?\d{2}){4}|34(?:[ .-]?\d){9}|[1-9]\d{8,14})(?!\d)",
    # Country, area and number: a long group, or several short ones.
    rf"(?<![\d+])\+(?:{_COUNTRY})[ .-]?(?:\(0\) ?)?\(?\d{{1,5}}\)?(?: ?[ ./-] ?)(?:\d{{5,9}}(?:-\d{{1,4}})?|\d{{2,4}}(?:[ .-]\d{{2,4}}){{1,4}})(?!\d)",
    r"(?<![\p{L}\d+.,-])(?:0[1-9](?:[ .-]\d{2}){4}|0\d{2,4}[ /]\d{5,8}|[2-9]\d{2}[2-9]\d{6}|0[1-9]\d{8})(?![.,-]?\d|\p{L})",
))
_SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)"
_CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)"
#: Countries by the length of their account numbers (IBAN).
_ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|CR|HR|LI|LV",
    22: "BG|BH|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_ACCOUNT = r"(?<![\p{L}\d])(?:" + "|".join(
    rf"(?:{countries})\d{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in _ACCOUNTS.items()
) + r")(?![\p{L}\d])"
PATTERN = "|".join((_MAIL, _TOKEN, _ADDRESS, _DATE, _PHONE, _SOCIAL, _CARD, _ACCOUNT))


def _let(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is evaluated once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _feistel(left: str, right: str, shift, result: str) -> str:
    """Halves that take turns: each is shifted by an amount that depends on the other, the round and the key."""
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('l', {left}, 'r', {right}), (a, i) -> if(i % 2 = 0, "
        f"named_struct('l', {shift('a.l', 'a.r', 0)}, 'r', a.r), named_struct('l', a.l, 'r', {shift('a.r', 'a.l', 1)})), "
        f"a -> {result})"
    )


def _permuted_text(value: str, alphabets: list[str], key: str) -> str:
    """Permute strings of one length; every character stays in its alphabet.

    With several alphabets, letters of none of them become some of the first.
    """

    def shift(own: str, other: str, _: int) -> str:
        amount = "cast(conv(substr(h, pmod(4 * j, 60) + 1, 4), 16, 10) as int)"
        letter = f"substr({own}, j, 1)"
        moved = " ".join(
            f"when instr('{x}', {letter}) > 0 then substr('{x}', (instr('{x}', {letter}) - 1 + {amount}) % {len(x)} + 1, 1)"
            for x in alphabets
        )
        if len(alphabets) > 1:
            moved += rf" when {letter} rlike r'\p{{L}}' then substr('{alphabets[0]}', {amount} % {len(alphabets[0])} + 1, 1)"
        letters = f"array_join(transform(sequence(1, length({own})), j -> case {moved} else {letter} end), '')"
        return f"if({own} = '', '', {_let(f'sha2(concat_ws(chr(0), {key}, i, {other}), 256)', 'h', letters)})"

    half = f"(length({value}) div 2)"
    return _feistel(f"substr({value}, 1, {half})", f"substr({value}, {half} + 1)", shift, "concat(a.l, a.r)")


def _permuted_number(value: str, halves: tuple[int, int], key: str) -> str:
    """Permute the numbers from 0 to the product of ``halves`` less 1."""

    def shift(own: str, other: str, side: int) -> str:
        digest = f"substr(sha2(concat_ws(chr(0), {key}, i, {other}), 256), 1, 12)"
        return f"(({own} + cast(conv({digest}, 16, 10) as bigint)) % {halves[side]}L)"

    size = f"{halves[1]}L"
    return _feistel(f"(({value}) div {size})", f"(({value}) % {size})", shift, f"a.l * {size} + a.r")


def _luhn(digits: str) -> str:
    """The digits' checksum as on payment cards; valid numbers have 0."""
    digit = f"cast(substr({digits}, length({digits}) + 1 - k, 1) as int)"
    doubled = f"if(k % 2 = 1, {digit}, {digit} * 2 - if({digit} > 4, 9, 0))"
    return f"(aggregate(sequence(1, length({digits})), 0, (s, k) -> s + {doubled}) % 10)"


def _mod97(account: str) -> str:
    """Remainder by 97 of digits and capital letters, which stand for 10 to 35."""
    letter = f"ascii(substr({account}, k, 1))"
    return f"aggregate(sequence(1, length({account})), 0, (s, k) -> if({letter} < 65, s * 10 + {letter} - 48, s * 100 + {letter} - 55) % 97)"


def _refilled(digits: str) -> str:
    """The match ``m`` with its digits replaced in order, separators kept."""
    place = "length(regexp_replace(substr(m, 1, p), '[^0-9]', ''))"
    fill = f"if(substr(m, p, 1) between '0' and '9', substr(d, {place}, 1), substr(m, p, 1))"
    return _let(digits, "d", f"array_join(transform(sequence(1, length(m)), p -> {fill}), '')")


def _pseudonym(key: str) -> str:
    """SQL for the pseudonym of the match ``m``; a match that is not valid stays as it is."""
    only = "regexp_replace(m, '[^0-9]', '')"

    def keyed(kind: str) -> str:
        return f"concat({key}, '{kind}')"

    mail = _let("lower(substring_index(m, '@', 1))", "n", _permuted_text("n", [_NAME, _ACCENTED, _GREEK, _CYRILLIC], keyed("mail")))
    token = _let("lower(m)", "n", _permuted_text("n", [_HEX], keyed("token")))
    octets = "transform(split(m, '[.]'), x -> cast(x as bigint))"
    packed = _let(octets, "o", "((o[0] * 256 + o[1]) * 256 + o[2]) * 256 + o[3]")
    address = _let(
        _permuted_number("n", (65536, 65536), keyed("address")), "q",
        "concat_ws('.', q div 16777216, q div 65536 % 256, q div 256 % 256, q % 256)",
    )
    # A country code stays; the digits after it are permuted.
    country = f"if(m like '+%', regexp_extract({only}, '^({_COUNTRY})', 1), '')"
    phone = _let(country, "c", f"concat(c, {_let(f'substr({only}, length(c) + 1)', 'n', _permuted_text('n', [_DIGITS], keyed('phone')))})")
    # Country and letters stay, and the check digits follow from the rest.
    account = "replace(m, ' ', '')"
    moved = _let(f"substr({account}, 5)", "n", _permuted_text("n", [_DIGITS], keyed("account")))
    check = f"lpad(cast(98 - {_mod97('concat(b, left(m, 2), 0, 0)')} as string), 2, '0')"
    iban = _let(moved, "b", f"concat({check}, regexp_replace(b, '[^0-9]', ''))")
    valid = _let(f"concat(substr({account}, 5), left(m, 4))", "b", f"{_mod97('b')} = 1")
    social = _let(only, "n", _permuted_text("n", [_DIGITS], keyed("social")))
    card = _let(
        f"substr({only}, 1, length({only}) - 1)", "n",
        _let(_permuted_text("n", [_DIGITS], keyed("card")), "c", f"concat(c, (10 - {_luhn('concat(c, 0)')}) % 10)"),
    )

    def date(form: str) -> str:
        days = f"datediff(to_date(try_to_timestamp(m, '{form}')), date'{_FIRST_DAY}')"
        moved = _let(days, "n", _permuted_number("cast(n as bigint)", _DAY_HALVES, keyed("date")))
        if form == "dd/MM/yyyy":
            # Only days after the 12th are read this way. They are permuted again until they
            # are such days, so no date can look like one that was read month first.
            again = f"w = {days} and z = 1 or day(date_add(date'{_FIRST_DAY}', cast(w as int))) <= 12"
            moved = (
                f"aggregate(sequence(1, 64), cast({days} as bigint), (w, z) -> "
                f"if({again}, {_permuted_number('w', _DAY_HALVES, keyed('date'))}, w))"
            )
        return f"date_format(date_add(date'{_FIRST_DAY}', cast({moved} as int)), '{form}')"

    def dated(form: str) -> str:
        return f"year(try_to_timestamp(m, '{form}')) between 1900 and 2099"

    cases = [
        ("contains(m, '@')", f"concat({mail}, substr(m, instr(m, '@')))"),
        ("m rlike '^[0-9a-fA-F]{32,64}$'", f"if(m = upper(m), upper({token}), {token})"),
        ("m rlike '^[0-9]{1,3}([.][0-9]{1,3}){3}$'", f"if(exists({octets}, x -> x > 255), m, {_let(packed, 'n', address)})"),
    ]
    for look, forms in (
        ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", ["yyyy-MM-dd"]),
        ("^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$", ["dd.MM.yyyy"]),
        ("^[0-9]{2}/[0-9]{2}/[0-9]{4}$", ["MM/dd/yyyy", "dd/MM/yyyy"]),
    ):
        cases += [(f"m rlike '{look}' and {dated(form)}", date(form)) for form in forms]
        cases.append((f"m rlike '{look}'", "m"))
    cases += [
        ("m rlike '^[0-9]{3}-[0-9]{2}-[0-9]{4}$'", f"if(m rlike '^(000|666|9)|-00-|-0000$', m, {_refilled(social)})"),
        ("m rlike '^[A-Z]{2}'", f"if({valid}, {_refilled(iban)}, m)"),
        (f"m like '+%' or length({only}) < 13", _refilled(phone)),
        (f"{_luhn(only)} = 0 and not m rlike '^0+$'", _refilled(card)),
    ]
    return f"case {' '.join(f'when {test} then {value}' for test, value in cases)} else m end"


def pseudonymized(docs: DataFrame, column: str, key: str, count_as: str | None = None) -> DataFrame:
    """``docs`` with the personal data in a text column replaced.

    ``count_as`` names a column that gets the number of values replaced. ``key``
    is the secret that picks the permutations; it reaches the tasks as data and
    appears in no query plan. A null text stays null with 0 values; a text
    without personal data stays as it is, and so do repeated rows. Numbers and
    dates that are not valid, such as card numbers with a wrong check digit, are
    left alone. Dates with slashes are read month first where that is valid.
    """
    secret = docs.sparkSession.createDataFrame(pa.table({"secret": [key.encode().hex()]})).scalar()
    text, pattern = f"`{column.replace('`', '``')}`", f"r'{PATTERN}'"
    joined = f"array_join(zip_with(split(t, {pattern}, -1), c, (g, v) -> concat(g, coalesce(v, ''))), '')"
    counted = "size(filter(zip_with(f, c, (m, v) -> m <> v), x -> x))"
    # The columns are read here and have other names within, whatever theirs are.
    replaced = _let(text, "t", _let(f"`{_SECRET}`", "u", _let(f"regexp_extract_all(t, {pattern}, 0)", "f", _let(
        f"transform(f, m -> {_pseudonym('u')})", "c", f"named_struct('text', {joined}, 'n_changed', {counted})"
    ))))
    new = F.expr(f"if({text} rlike {pattern}, {replaced}, named_struct('text', {text}, 'n_changed', 0))")
    result = f"{_SECRET}_result"
    found = docs.withColumn(_SECRET, secret).withColumn(result, new).withColumn(column, F.col(f"{result}.text"))
    if count_as:
        found = found.withColumn(count_as, F.col(f"{result}.n_changed"))
    return found.drop(_SECRET, result)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of values replaced.

    The secret key comes from the session setting ``spark.skyledger.pseudonymSecret``.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return pseudonymized(docs, "text", pseudonym_key(spark), count_as="n_changed")


def pseudonym_key(spark: SparkSession) -> str:
    """The configured secret; without one, a random one that links values only within this run."""
    configured = spark.conf.get(KEY_CONF, None)
    if not configured:
        warnings.warn(f"{KEY_CONF} is not set: pseudonyms of this run cannot be linked to those of others", stacklevel=2)
    return configured or secrets.token_hex(32)
