"""Personal data replaced by pseudonyms of the same form.

Numbers and dates are found by pattern, checked (digits that sum up as a card
number's do, octets below 256, days of the calendar) and passed through a
keyed Feistel network over exactly the values of their form: a card number
becomes another valid card number, a date another date. The mapping is one to
one and the same in every document, so equal values stay linked, and whoever
has the key can undo it. Names in mail addresses and credentials are keyed
letter by letter within their alphabets.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

ROUNDS = 8
#: The days from 1900 to 2099 are 17 x 4297.
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)

_START, _END = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
#: Digits after the country code, where a country has one length for nearly all numbers.
_NATIONAL = {8: "45|47|65|852", 9: "27|31|33|34|41|48|61|351|420", 10: "1|7|30|44|52|57|90|91"}
#: No space here that leads to an address, a date or another number with a form of its own.
_NO_OTHER = (r"(?! (?:(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
             r"|[0-9]{3}[-.][0-9]{3}[-.][0-9]{4}))")
#: No space that leads to a card.
_NO_CARD = r"(?! [0-9]{4}(?:(?:[ -][0-9]{4}){3}(?![0-9]|[ -][0-9]{4})|[ -][0-9]{6}[ -][0-9]{4}))"
#: The group before this is no part of a date, an address or a card with longer groups.
_ALONE = r"(?![0-9A-Za-z]|(?!\3)[./-][0-9]|\3[0-9]{6})"
#: What each kind of value looks like; the first kind that fits is taken.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+])\+(?:" + "|".join(rf"(?:{codes})(?: ?\(0\))?(?:{_NO_OTHER}[ ().-]{{0,2}}[0-9]){{{n}}}{_END}" for n, codes in _NATIONAL.items())
             + rf"|[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)|[0-9]{{1,4}})(?:{_NO_OTHER}{_NO_CARD}[ .-]?[0-9]{{2,4}}){{2,4}}{_END})"
             + r"|(?<![0-9A-Za-z(])\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}" + _END + "|" + _START + r"[0-9]{3}([-.])[0-9]{3}\1[0-9]{4}" + _END,
    "date": _START + r"(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]" + _END + "|" + _START + r"[0-3][0-9]([./])[01][0-9]\2(?:19|20)[0-9]{2}" + _END,
    "social": _START + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END,
    "address": r"(?<![0-9A-Za-z.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])",
    "card": _START + r"(?:[0-9]{13,19}|[0-9]{6}[ -][0-9]{13}|[0-9]{4}([ -])(?:[0-9]{6}\3[0-9]{4,5}|[0-9]{4}\3[0-9]{5}|[0-9]{3}\3[0-9]{3}\3[0-9]{3}"
            + rf"|[0-9]{{4}}\3[0-9]{{4}}\3[0-9]{{4}}(?:(?=(?:\3[0-9]{{4}}){{4}}(?!\3?[0-9]))|(?:\3[0-9]{{4}}{_ALONE})*+(?:\3[0-9]{{1,3}}{_ALONE})?)))" + _END,
    "key": _START + r"AKIA[0-9A-Z]{16}" + _END + r"|(?i:(?<=token = \"|password=|secret=|api_key=))[0-9A-Fa-f]{16,64}" + _END,
}
ANY = "|".join(PATTERNS.values())


_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def _noise(key: str, *parts: Column) -> Column:
    """A number below 2^60 that depends on the key and the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("/", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def feistel(a: Column, b: Column, m: Column | int, n: Column | int, key: str) -> Column:
    """A keyed one-to-one mapping of the pairs (a, b) with a < m and b < n."""
    def state(a, b, m, n) -> Column:
        return F.struct(*[(x if isinstance(x, Column) else F.lit(x)).cast("long").alias(name) for x, name in ((a, "a"), (b, "b"), (m, "m"), (n, "n"))])

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state(a, b, m, n), lambda s, i: state(
        s["b"], F.pmod(s["a"] + _noise(key, i.cast("string"), s["m"].cast("string"), s["b"].cast("string")), s["m"]), s["n"], s["m"]))


def _digits(digits: Column, key: str) -> Column:
    """Other digits in place of two or more, up to eighteen."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    mixed = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), F.pow(F.lit(10), half), F.pow(F.lit(10), n - half), key)
    return F.concat(F.lpad(mixed["a"].cast("string"), half, F.lit("0")), F.lpad(mixed["b"].cast("string"), n - half, F.lit("0")))


def _characters(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.substring(value, i, F.lit(1)))


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn by those of ``digits``."""
    start = F.struct(F.lit("").alias("done"), digits.alias("left"))
    return F.aggregate(_characters(form), start, lambda s, c: F.when(c.between("0", "9"), F.struct(
        F.concat(s["done"], F.substring(s["left"], 1, 1)).alias("done"), F.substring(s["left"], F.lit(2), F.length(s["left"])).alias("left"))
    ).otherwise(F.struct(F.concat(s["done"], c).alias("done"), s["left"].alias("left"))), lambda s: s["done"])


def _lettered(value: Column, alphabets: list[str], key: str) -> Column:
    """Each character moved within its alphabet, by a distance that depends on
    all others: one pass from either end. Of a value longer than any real name,
    every 64 characters are moved on their own."""
    def step(done: Column, c: Column) -> Column:
        moved = c
        for letters in alphabets:
            place = F.instr(F.lit(letters), c) - 1
            moved = F.when(place >= 0, F.substring(F.lit(letters), (F.pmod(place + _noise(key, done), F.lit(len(letters))) + 1).cast("int"), F.lit(1))).otherwise(moved)
        return F.concat(done, moved)

    def moved(piece: Column) -> Column:
        once = F.aggregate(_characters(piece), F.lit(""), step)
        return _with(F.reverse(once), lambda back: F.aggregate(_characters(back), F.lit(""), step, lambda done: F.reverse(done)))

    return F.array_join(F.transform(F.regexp_extract_all(value, F.lit(".{1,64}"), F.lit(0)), moved), "")


def check_sum(digits: Column) -> Column:
    """The sum that is a multiple of ten in a valid card number."""
    n = F.length(digits)
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + _weighed(F.substring(digits, n - i + 1, F.lit(1)).cast("int"), i))


def _weighed(digit: Column, place: Column) -> Column:
    return F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed only once."""
    return F.transform(F.array(value), use)[0]


def _card(value: Column, key: str) -> Column:
    """Keeps the first digit; the last one makes the new number valid. Null for
    a number that is not valid."""
    def other(digits: Column) -> Column:
        body = F.concat(F.substring(digits, 1, 1), _digits(F.substring(digits, F.lit(2), F.length(digits) - 2), f"{key}/card"))
        return _with(body, lambda body: _refilled(value, F.concat(body, F.pmod(-check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))))

    return _with(_only_digits(value), lambda digits: F.when(check_sum(digits) % 10 == 0, other(digits)))


def _cards(value: Column, key: str) -> Column:
    """A card number, or a row of groups of four digits. A row may have other
    numbers before and after a card; the first groups that are valid count."""
    def state(done: Column, held: Column) -> Column:
        return F.struct(done.alias("done"), held.alias("held"))

    def step(s: Column, group: Column) -> Column:
        held, n = F.concat(s["held"], group), F.length(group)
        size = F.when(n > 5, n).when(group.rlike("[0-9]{4}"), 19).otherwise(19 + n)
        first = F.length(held) - size
        card = F.when(first >= 0, _with(F.substring(held, first + 1, size), lambda x: _card(x, key)))
        # No card begins before the last 30 characters.
        early = F.greatest(F.lit(0), F.length(held) - 30)
        return _with(card, lambda card: F.when(card.isNull(), state(
            F.concat(s["done"], F.substring(held, F.lit(1), early)), F.substring(held, early + 1, F.length(held)))).otherwise(
            state(F.concat(s["done"], F.substring(held, F.lit(1), first), card), F.lit(""))))

    def some(s: Column, part: Column) -> Column:
        """A part of a long row; its text is put together apart, so that the time follows the length."""
        return _with(F.aggregate(part, state(F.lit(""), s["held"]), step), lambda x: state(F.concat(s["done"], x["done"]), x["held"]))

    row = r"^(?:[0-9]{4}[ -]){3}"
    parts = F.when(value.rlike(row), F.transform(
        F.regexp_extract_all(value, F.lit("(?:[ -]?[0-9]++){1,500}"), F.lit(0)), lambda x: F.regexp_extract_all(x, F.lit("[ -]?[0-9]+"), F.lit(0)))).otherwise(F.array(F.array(value)))
    return F.aggregate(parts, state(F.lit(""), F.lit("")), some, lambda s: F.concat(s["done"], s["held"]))


def _phone(value: Column, key: str) -> Column:
    """Keeps the country code, which need not stand apart if its country is known."""
    digits = _only_digits(value)
    known = F.length(F.regexp_extract(digits, "^(?:" + "|".join(f"(?:{codes})(?=[0-9]{{{n}}}$)" for n, codes in _NATIONAL.items()) + ")", 0))
    code = F.when(~value.startswith("+"), 0).when(known > 0, known).otherwise(F.length(F.regexp_extract(value, r"^\+([0-9]{1,3})(?![0-9])", 1)))
    kept, rest = F.substring(digits, F.lit(1), code), F.substring(digits, code + 1, F.length(digits))
    return F.when(F.length(rest).between(6, 18), _refilled(value, F.concat(kept, _digits(rest, f"{key}/phone")))).otherwise(value)


def _date(value: Column, day: Column, form: str, key: str) -> Column:
    since = F.date_diff(day, F.lit(_FIRST_DAY).cast("date"))
    mixed = feistel(F.floor(since / _DAYS[1]), since % _DAYS[1], *_DAYS, f"{key}/date")
    other = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), (mixed["a"] * _DAYS[1] + mixed["b"]).cast("int")), form)
    return F.when(day.isNotNull(), other).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    mixed = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 1 << 16, 1 << 16, f"{key}/address")
    other = F.concat_ws(".", *[x.cast("string") for half in ("a", "b") for x in (F.shiftright(mixed[half], 8), mixed[half].bitwiseAND(F.lit(255)))])
    return F.when(F.array_max(parts) < 256, other).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a found value; a value that fails its check stays."""
    local = F.substring_index(value, "@", 1)
    dotted = F.translate(value, "/", ".")
    turned = F.when(value.contains("/"), _date(value, F.try_to_date(dotted, "dd.MM.yyyy"), "dd/MM/yyyy", key)).otherwise(
        _date(value, F.try_to_date(dotted, "dd.MM.yyyy"), "dd.MM.yyyy", key))
    return (
        F.when(value.contains("@"), F.concat(_lettered(local, [_LOWER, _UPPER, _DIGITS], f"{key}/mail"), F.substring(value, F.length(local) + 1, F.length(value))))
        .when(value.rlike(r"^[+(]|^[0-9]{3}[-.][0-9]{3}[-.][0-9]{4}$"), _phone(value, key))
        .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _date(value, value.try_cast("date"), "yyyy-MM-dd", key))
        .when(value.rlike("^[0-9]{2}([./])[0-9]{2}\\1[0-9]{4}$"), turned)
        .when(value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), _refilled(value, _digits(_only_digits(value), f"{key}/social")))
        .when(value.contains("."), _address(value, key))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), _lettered(F.substring(value, F.lit(5), F.length(value)), [_UPPER, _DIGITS], f"{key}/key")))
        .when(value.rlike("[a-f]"), _lettered(value, ["0123456789abcdef"], f"{key}/key"))
        .when(value.rlike("[A-F]"), _lettered(value, ["0123456789ABCDEF"], f"{key}/key"))
        .otherwise(_cards(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by pseudonyms made with
    ``key``, and a column ``personal_data`` with how many values were replaced.

    Null texts stay null and count none. Numbers that look like card numbers,
    addresses or dates but fail their check stay as they are.
    """
    found = docs.withColumn("_found", F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))))
    found = found.withColumn("_new", F.transform("_found", lambda value: pseudonym(value, key)))
    between = F.split("text", ANY)
    joined = F.array_join(F.flatten(F.zip_with(between, "_new", lambda text, new: F.array(text, F.coalesce(new, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda old, new: old != new), lambda x: x))
    some = F.size("_found") > 0
    return found.withColumns({"text": F.when(some, joined).otherwise(F.col("text")), "personal_data": F.when(some, changed).otherwise(0).cast("long")}).drop("_found", "_new")


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str = "strata") -> DataFrame:
    """Every document with its personal data replaced: doc_id, text and
    personal_data, the number of values replaced."""
    return pseudonymise(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
