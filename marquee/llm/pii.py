"""Find personal data in documents.

Regular expressions propose spans; checksums (Luhn for cards, mod 97 for bank
accounts) and number rules confirm them; words around a span raise its score.
Kinds without a checksum of their own count only where the words around them say
what they are.  All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Score from which a span is reported.  Checked kinds start at it.
THRESHOLD = 0.6
#: Characters on either side of a span that are searched for context words.
CONTEXT_CHARS = 40
#: Fewest characters that any pattern matches, and numbers that are summed together.
_SHORTEST, _SUMMED = 3, 256

# Possessive quantifiers and look-behinds start each attempt at the beginning of a run of
# characters, so texts of any length are scanned once.  They do not change what matches.
_EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Countries by the length of their bank account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}


def _account(length: int, countries: str) -> str:
    """Pattern of account numbers of one length, in groups of four with or without spaces between them."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


# The country fixes where a number ends, so words in capitals after it do not join it.
_IBAN = (
    r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join(_account(*item) for item in _IBAN_COUNTRIES.items())
    + r")(?![A-Za-z0-9])"
)
_LOCAL_PHONE = r"(?<![0-9+])(?<!\+[0-9]{1,3}[\x20-]?)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn(span: Column) -> Column:
    """Whether the digits of a span pass the Luhn check."""
    backwards = F.split(F.reverse(_digits(span)), "")

    def value(digit: Column, i: Column) -> Column:
        digit = digit.cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1, doubled).otherwise(digit)

    values = F.transform(F.array_remove(backwards, ""), value)
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97(span: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 modulo 97."""
    plain = F.replace(span, F.lit(" "), F.lit(""))
    turned = F.array_remove(F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), ""), "")

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(turned, F.lit(0), step) == 1


def _phone_length(span: Column) -> Column:
    return F.length(_digits(span)).between(9, 15)


#: kind: (pattern, what a text must contain to be searched, check, score without context, context words)
KINDS = {
    "email": (_EMAIL, "@", None, 0.9, "mail|contact"),
    "ip": (_IP, r"[0-9]\.[0-9]", lambda s: s.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "ip|address|host|server"),
    "card": (_CARD, r"(?:[0-9][\x20-]?){12}", luhn, 0.7, "card|visa|credit|payment"),
    "phone": (_PHONE, r"\+[0-9]", _phone_length, 0.7, "phone|tel|call|mobile|fax"),
    "iban": (_IBAN, r"[A-Z]{2}[0-9]{2}", mod97, 0.7, "iban|account|bank|konto|compte"),
    "local_phone": (_LOCAL_PHONE, r"[0-9]{3}[\x20.-][0-9]{4}", None, 0.4, "phone|tel|call|mobile|fax"),
}
BASE_KINDS = ("email", "ip", "card", "phone")
_SPAN = "array<struct<start:int,rank:int,kind:string,stop:int,score:double>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(sizes: Column) -> Column:
    """For each place in an array of numbers, the sum of all before it.

    Sums are taken over blocks first, as an array can only grow by being copied.
    """

    def sums(values: Column, start: Column) -> Column:
        nothing = F.struct(start.cast("long").alias("at"), F.array().cast("array<bigint>").alias("sums"))
        return F.aggregate(
            values, nothing,
            lambda s, x: F.struct((s["at"] + x).alias("at"), F.concat(s["sums"], F.array(s["at"])).alias("sums")), lambda s: s["sums"],
        )

    def in_blocks(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / _SUMMED).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * _SUMMED + 1, F.lit(_SUMMED)))
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda a, x: a + x))
        return F.flatten(F.zip_with(blocks, sums(totals, F.lit(0)), sums))

    return F.when(F.size(sizes) > 0, _with(sizes, in_blocks))


def _spans(text: Column, rank: int, kind: str) -> Column:
    """Confirmed spans of one kind, in code points, from what lies between and in the matches."""
    pattern, hint, check, score, words = KINDS[kind]
    pieces = F.arrays_zip(
        F.split(text, pattern).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )

    def ends(piece: Column) -> Column:
        """A piece with its lengths, and only as much text as context can reach."""
        between, match = piece["before"], F.coalesce(piece["match"], F.lit(""))
        return F.struct(
            F.length(between).alias("skip"), F.length(match).alias("size"), piece["match"].alias("match"),
            F.concat(F.left(between, F.lit(CONTEXT_CHARS)), F.when(F.length(between) < CONTEXT_CHARS, F.left(match, F.lit(CONTEXT_CHARS))).otherwise("")).alias("head"),
            F.concat(F.right(between, F.lit(CONTEXT_CHARS)), F.right(match, F.lit(CONTEXT_CHARS))).alias("tail"),
            F.right(between, F.lit(CONTEXT_CHARS)).alias("near"),
        )

    def located(rows: Column) -> Column:
        def place(row: Column, at: Column, i: Column) -> Column:
            # Matches are at least _SHORTEST long, so context never reaches further than these pieces.
            reach = CONTEXT_CHARS // _SHORTEST + 1
            first = F.greatest(i - reach, F.lit(0))
            before = F.concat(F.array_join(F.transform(F.slice(rows, first + 1, i - first), lambda r: r["tail"]), ""), row["near"])
            after = F.array_join(F.transform(F.slice(rows, i + 2, F.lit(reach)), lambda r: r["head"]), "")
            around = F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS)))
            bonus = F.when(around.rlike(rf"(?i)\b(?:{words})"), 0.3).otherwise(0.0)
            start = (at + row["skip"]).cast("int")
            return F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (start + row["size"]).alias("stop"),
                F.least(F.lit(1.0), F.lit(score) + bonus).alias("score"),
            )

        starts = running_sums(F.transform(rows, lambda r: r["skip"] + r["size"]))
        numbered = F.transform(F.arrays_zip(rows.alias("row"), starts.alias("at")), lambda x, i: F.struct(x["row"].alias("row"), x["at"].alias("at"), i.alias("i")))
        valid = F.filter(numbered, lambda x: x["row"]["match"].isNotNull() & (F.lit(True) if check is None else check(x["row"]["match"])))
        return F.transform(valid, lambda x: place(x["row"], x["at"], x["i"]))

    found = _with(F.transform(pieces, ends), located)
    likely = F.filter(found, lambda s: s["score"] >= THRESHOLD)
    return F.when(text.rlike(hint), likely.cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def with_personal_data(docs: DataFrame, *carry: str | Column) -> DataFrame:
    """Carried columns and ``spans``: kind, start, stop (exclusive, in code points) and score, by start.

    A NULL text has no spans.  Spans of different kinds may overlap.
    """
    # A text without digits and @ has nothing to find; most texts end here.
    text = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    spans = F.concat(*(_spans(text, rank, kind) for rank, kind in enumerate(KINDS)))
    empty = F.array().cast(_SPAN)
    return docs.select(*carry, F.when(text.isNotNull(), F.array_sort(spans)).otherwise(empty).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the number of spans of each main kind, a digest of those, and all spans."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    return with_personal_data(docs, "doc_id").select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(BASE_KINDS)),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
