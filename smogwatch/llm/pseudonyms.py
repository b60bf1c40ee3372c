"""Replace personal data by keyed pseudonyms of the same format.

Validated numbers and dates are permuted within their own format by a Feistel network, so
a value gets the same pseudonym wherever it stands, different values stay different, and
only the holder of the key can compute the table back:

* payment cards: 13 to 16 digits that pass the Luhn check; the pseudonym passes it too
* telephone numbers with a country code, or in the national layouts of North America, Britain,
  France, Germany and Spain; country code, leading 0 and layout stay. Digits without any layout
  count only after a word such as ``phone``
* IPv4 addresses
* numeric dates from 1904 to 2099, year first or last; the pseudonym is a real date. Where day
  and month could be swapped, it is one in either order

Names before an ``@`` have no such format; they, and quoted keys after words such as
``token =``, become keyed digests in the same letter case and of fixed or equal length.
Numbers that fail validation are left as they are.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.frames import let, unused

ROUNDS = 8
EMAIL = "[\\p{L}\\p{N}._%+-]+@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)+"
SECRET = "(?i:token|secret|password|api_key)\\s*=\\s*\"[A-Za-z0-9_/+-]{16,}\""
IPV4 = "(?<![\\d.])(?:(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)\\.){3}(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)(?!\\.?\\d)"
_GAP = "[ \\u00a0\\u202f./-]"
_CODE = "(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\\d{3})"
_ABROAD = "(?:(?<![\\d+])\\+|(?<![\\d.])00 ?(?=[34]|\\d{1,3}[ (./-]))"
_TRUNK = f"{_GAP}?(?:\\(0\\){_GAP}?)?"
INTERNATIONAL = f"{_ABROAD}(?:" + "|".join([
    f"(?:3[134]|351|41|420|48){_TRUNK}\\d(?:{_GAP}?\\d){{8}}(?!\\d)",
    f"44{_TRUNK}\\(?\\d(?:\\)?{_GAP}?\\d){{9}}(?!\\d)",
    f"\\d{{1,3}}{_TRUNK}\\(?\\d{{3}}\\)?{_GAP}?\\d{{3}}{_GAP}?\\d{{4}}(?!\\d)",
    f"{_CODE}{_TRUNK}\\(?\\d{{1,5}}\\)?(?:{_GAP}\\d{{5,8}}(?:-\\d{{1,4}})?|(?:{_GAP}\\d{{2,4}}){{1,4}})(?!\\d)",
    f"{_CODE}{_TRUNK}\\d{{6,12}}(?!\\d)",
]) + ")"
NATIONAL = "(?<!\\d)(?<!\\d\\.)(?:" + "|".join([
    "\\(\\d{3}\\)[ .-]?\\d{3}[ .-]?\\d{4}",
    "(?:\\d{3}-\\d{3}-|\\d{3}\\.\\d{3}\\.|\\d{3}[ /]\\d{3}-|[2-9]\\d\\d [2-9]\\d\\d )\\d{4}",
    *[f"0[1-9](?:{gap}\\d\\d){{4}}" for gap in ("", "[ \\u00a0\\u202f]", "-", "\\.", "/")],
    "0[1-9]\\d{8,10}",
    "\\(?0[1-9]\\d{1,4}\\)?(?: ?[/-] ?|[ \\u00a0])(?:\\d{5,8}(?:-\\d{1,4})?|\\d{3,4}[ -]\\d{3,4}|\\d{2,3}(?:[ -]\\d\\d){2,3})",
    "\\(?0[1-9]\\d{2,4}(?:\\) ?| ?/ ?)\\d{3,4}",
    "[6-9]\\d\\d(?:(?:[ -]\\d{3}){2}|(?:[ .-]\\d\\d){3})",
    "9\\d[ .-]\\d{3}(?:[ .-]\\d\\d[ .-]?\\d\\d)",
    "(?<=(?i:phone|fono|fon|tel|call|fax|mobile?|m\\u00f3vil|handy|cell)[.:]{0,2} {0,2})(?:\\d{3}[ -]\\d{4}|\\d{7,12})",
]) + ")(?!\\.?\\d)"
PHONE = f"{INTERNATIONAL}|{NATIONAL}"

_YEAR, _MONTH, _DAY = "(?:19|20)\\d\\d", "(?:1[0-2]|0?[1-9])", "(?:3[01]|[12]\\d|0?[1-9])"
_EITHER = lambda gap: f"(?:{_MONTH}{gap}{_DAY}|{_DAY}{gap}{_MONTH}){gap}"
DATE = "|".join([
    f"(?<![\\d-])(?:{_YEAR}-{_MONTH}-{_DAY}|{_EITHER('-')}(?:{_YEAR}|\\d\\d))(?![\\d-])",
    f"(?<!\\d)(?<!\\d[./])(?:{_YEAR}/{_MONTH}/{_DAY}|{_YEAR}\\.{_MONTH}\\.{_DAY}|{_EITHER('/')}(?:{_YEAR}|\\d\\d)"
    f"|{_DAY}\\. ?{_MONTH}\\. ?{_YEAR}|(?=\\d\\d\\.\\d\\d\\.){_DAY}\\.{_MONTH}\\.\\d\\d)(?![./]?\\d)",
])

CARD = "(?<![\\d.])(?!00)\\d(?:[ -]?\\d){12,15}(?!\\d)"
# Looks ahead only, so that a card is also found behind a number that stands before it.
CARD_LAYOUT = (
    "(?<![\\d.])(?!00)(?=((?:\\d{13,16}|\\d{4}(?: \\d{4}){3}|\\d{4}(?:-\\d{4}){3}|\\d{4} \\d{6} \\d{4,5}|\\d{4}-\\d{6}-\\d{4,5}"
    "|\\d{4}(?: \\d{3}){3})(?!\\d)))"
)
ANY = f"{EMAIL}|{SECRET}|(?=[\\d+(])(?:{IPV4}|{PHONE}|{DATE})"
FIRST_DAY = "1904-01-01"
FOUR_YEARS = 1461  # days; 1904 to 2099 are 49 such spans
# The days of four years, a leap year first, that cannot be the number of a month.
LATE_DAYS = [i for i in range(FOUR_YEARS) if (date(1904, 1, 1) + timedelta(i)).day > 12]


def digest(key: str, *values: Column) -> Column:
    """60 bits of a keyed digest, as a whole number."""
    text = F.concat_ws("|", F.lit(key), *[v.cast("string") for v in values], F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, a: int | Column, b: int | Column, key: str, kind: str) -> Column:
    """Permute pairs of 0 <= left < a and 0 <= right < b; returns a struct ``l, r``.

    Each round adds a keyed digest of one half to the other, which the same digest undoes,
    so the whole is one to one for any a and b.
    """
    a, b = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (a, b))
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def turn(pair: Column, i: Column) -> Column:
        changed = F.pmod(pair["l"] + F.pmod(digest(f"{key}/{kind}/l", i, pair["r"]), a), a)
        return let(
            changed,
            lambda l: F.struct(
                l.alias("l"), F.pmod(pair["r"] + F.pmod(digest(f"{key}/{kind}/r", i, l), b), b).alias("r")
            ),
        )

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS // 2))), start, turn)


def luhn_sum(digits: Column, doubled_last: bool) -> Column:
    """Luhn sum of a string of digits; ``doubled_last``: the last digit is doubled."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    first = 0 if doubled_last else 1
    weighed = F.transform(
        values, lambda d, i: F.when(i % 2 == first, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    )
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d)


def laid_out(digits: Column, pattern: Column) -> Column:
    """``digits`` in the places of the digits of ``pattern``, which has as many."""
    marks = F.split(pattern, "")
    return F.aggregate(
        marks,
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, c: F.when(
            c.rlike("[0-9]"),
            F.struct(F.concat(done["text"], F.substr(digits, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
        lambda done: done["text"],
    )


def padded(number: Column, width: int | Column) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _number(text: Column) -> Column:
    return text.try_cast("long")


def _passes(value: Column) -> Column:
    return luhn_sum(F.regexp_replace(value, "[^0-9]", ""), False) % 10 == 0


def _one_of(cards: Column) -> Column:
    return F.concat(F.lit("(?<![\\d.])(?:"), F.array_join(cards, "|"), F.lit(")(?!\\d)"))


def cards_in(text: Column) -> Column:
    """The card numbers of a text, as written: those in a usual layout, then others in what is left."""

    def with_others(usual: Column) -> Column:
        left = F.when(F.size(usual) > 0, F.regexp_replace(text, _one_of(usual), F.lit("x"))).otherwise(text)
        return F.array_distinct(F.concat(usual, F.filter(F.regexp_extract_all(left, F.lit(CARD), F.lit(0)), _passes)))

    usual = F.filter(F.regexp_extract_all(text, F.lit(CARD_LAYOUT), F.lit(1)), _passes)
    return F.when(text.rlike("\\d(?:[ -]?\\d){12}"), let(usual, with_others)).otherwise(F.array().cast("array<string>"))


def _card(value: Column, key: str) -> Column:
    def permuted(digits: Column) -> Column:
        right = F.length(digits) - 9
        parts = feistel(
            _number(F.substring(digits, 1, 8)),
            _number(F.substr(digits, F.lit(9), right)),
            10**8,
            F.pow(F.lit(10), right).cast("long"),
            key,
            "card",
        )
        body = let(parts, lambda p: F.concat(padded(p["l"], 8), padded(p["r"], right)))
        return let(
            body, lambda x: laid_out(F.concat(x, F.pmod(-luhn_sum(x, True), F.lit(10)).cast("string")), value)
        )

    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(luhn_sum(digits, False) % 10 == 0, let(digits, permuted)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    def permuted(local: Column) -> Column:
        digits = F.regexp_replace(local, "[^0-9]", "")
        left = F.length(digits) - 4
        parts = feistel(
            _number(F.substr(digits, F.lit(1), left)), _number(F.substring(digits, -4, 4)), F.pow(F.lit(10), left).cast("long"), 10**4, key, "phone"
        )
        code = F.substr(value, F.lit(1), F.length(value) - F.length(local))
        return F.concat(code, let(parts, lambda p: laid_out(F.concat(padded(p["l"], left), padded(p["r"], 4)), local)))

    return let(F.regexp_replace(value, f"^(?:(?:\\+|00 ?){_CODE}{_TRUNK}|\\(?0)", ""), permuted)


def _address(value: Column, key: str) -> Column:
    octet = lambda i: _number(F.substring_index(F.substring_index(value, ".", i), ".", -1))
    parts = feistel(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), 65536, 65536, key, "ipv4")
    pair = lambda x: [F.floor(x / 256).cast("string"), (x % 256).cast("string")]
    return let(parts, lambda p: F.concat_ws(".", *pair(p["l"]), *pair(p["r"])))


def _date(value: Column, key: str) -> Column:
    part = lambda i: F.regexp_extract(value, "^(\\d+)(\\D+)(\\d+)(\\D+)(\\d+)$", i)
    year_first, short = F.length(part(1)) == 4, F.length(part(5)) == 2
    by_place = year_first | part(2).startswith(".")  # the layout tells day from month
    short = short & ~year_first
    first_year, spans = F.when(short, 2000).otherwise(1904), F.when(short, 25).otherwise(49).cast("long")
    start = F.when(short, F.lit("2000-01-01")).otherwise(F.lit(FIRST_DAY)).cast("date")
    year = F.when(year_first, _number(part(1))).when(short, _number(part(5)) + 2000).otherwise(_number(part(5)))
    one, two = _number(part(3)), F.when(year_first, _number(part(5))).otherwise(_number(part(1)))
    month_first = ~by_place & (one > 12)
    month, day = F.when(month_first, two).otherwise(one), F.when(month_first, one).otherwise(two)
    written = F.concat_ws("-", year.cast("string"), padded(month, 2), padded(day, 2))
    width = F.when((F.length(part(3)) == 1) | (F.length(F.when(year_first, part(5)).otherwise(part(1))) == 1), 1).otherwise(2)

    def text(y: Column, m: Column, d: Column) -> Column:
        wide = lambda x: F.when((width == 2) & (x < 10), padded(x, 2)).otherwise(x.cast("string"))
        y = F.when(short, padded(y % 100, 2)).otherwise(y.cast("string"))
        return (
            F.when(year_first, F.concat(y, part(2), wide(m), part(4), wide(d)))
            .when(month_first, F.concat(wide(m), part(2), wide(d), part(4), y))
            .otherwise(F.concat(wide(d), part(2), wide(m), part(4), y))
        )

    def of_day(number: Column) -> Column:
        return let(F.date_add(start, number.cast("int")), lambda x: text(F.year(x), F.month(x), F.day(x)))

    def permuted(n: Column) -> Column:
        any_day = feistel(F.floor(n / spans), n % spans, FOUR_YEARS, spans, key, "date")
        early = feistel((month - 1) * 12 + day - 1, year - first_year, 144, spans * 4, key, "date/early")
        past = (year - first_year) % 4 * 12 + month
        late = feistel(n % FOUR_YEARS - past * 12, F.floor(n / FOUR_YEARS), len(LATE_DAYS), spans, key, "date/late")
        days = F.array(*map(F.lit, LATE_DAYS))
        return (
            F.when(by_place, let(any_day, lambda p: of_day(p["l"] * spans + p["r"])))
            .when(day <= 12, let(early, lambda p: text(p["r"] + first_year, F.floor(p["l"] / 12) + 1, p["l"] % 12 + 1)))
            .otherwise(let(late, lambda p: of_day(F.get(days, p["l"].cast("int")) + p["r"] * FOUR_YEARS)))
        )

    number = F.datediff(written.try_cast("date"), start).cast("long")
    return let(number, lambda n: F.when(n >= 0, permuted(n)).otherwise(value))


def _email(value: Column, key: str) -> Column:
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.concat(F.lit("user"), padded(digest(f"{key}/email", F.lower(name), F.lower(host)), 19), F.lit("@"), host)


def _secret(value: Column, key: str) -> Column:
    old = F.regexp_extract(value, '"([^"]*)"', 1)
    long_digest = F.concat(*[F.sha2(F.concat_ws("|", F.lit(f"{key}/secret/{i}"), F.lower(old)), 256) for i in range(2)])
    new = F.rpad(long_digest, F.length(old), "0")
    new = F.when(old == F.upper(old), F.upper(new)).otherwise(new)
    return F.concat(F.substring_index(value, '"', 1), F.lit('"'), new, F.lit('"'))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; what fails validation comes back unchanged."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return F.coalesce(
        F.when(value.contains("@"), _email(value, key))
        .when(value.endswith('"'), _secret(value, key))
        .when(whole(IPV4), _address(value, key))
        .when(whole(CARD), _card(value, key))
        .when(value.rlike("^\\d{1,4}([-/.]) ?\\d\\d?\\1 ?\\d{1,4}$") & whole(DATE), _date(value, key))
        .otherwise(_phone(value, key)),
        value,
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with pseudonyms in ``text`` and ``n_pseudonyms``, the values replaced.

    Every text is rebuilt from the parts between matches and their pseudonyms, within the
    task that reads it. NULL text stays NULL with 0 values, an empty text stays empty,
    repeated rows get equal results, and an empty table gives an empty result. A column that is
    already called ``n_pseudonyms`` is replaced.
    """
    text = F.col("text")

    def rebuilt(pattern: Column) -> Column:
        pairs = F.zip_with(
            F.split(text, pattern),
            F.regexp_extract_all(text, pattern, F.lit(0)),
            lambda part, value: F.struct(
                F.concat(part, F.coalesce(pseudonym(value, key), F.lit(""))).alias("text"), value.alias("old"), part.alias("part")
            ),
        )
        return let(
            pairs,
            lambda p: F.struct(
                F.array_join(F.transform(p, lambda x: x["text"]), "").alias("text"),
                F.size(
                    F.filter(p, lambda x: x["old"].isNotNull() & (x["text"] != F.concat(x["part"], x["old"])))
                ).cast("long").alias("n"),
            ),
        )

    has_any = text.rlike("[0-9@\"]")
    pattern = let(cards_in(text), lambda c: F.when(F.size(c) > 0, F.concat(_one_of(c), F.lit(f"|{ANY}"))).otherwise(F.lit(ANY)))
    result = F.when(has_any, let(pattern, rebuilt)).otherwise(
        F.struct(text.alias("text"), F.lit(0).cast("long").alias("n"))
    )
    done = unused("_done", documents)
    return (
        documents.withColumn(done, result)
        .withColumns({"text": F.col(f"{done}.text"), "n_pseudonyms": F.coalesce(F.col(f"{done}.n"), F.lit(0).cast("long"))})
        .drop(done)
    )
