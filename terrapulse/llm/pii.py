"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Everything runs as built-in SQL expressions. Per kind of data a regular
expression proposes leftmost, non-overlapping matches; a match that fails its
check (octet range, number of digits, Luhn, mod-97) is dropped. Words shortly
before a match, and after the previous one of its kind, raise its score.

The patterns look back and take characters possessively where a plain pattern
would start over inside a run it has already read, so very long runs of letters
or digits stay linear.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.common import documents

CONTEXT_CHARS = 40
PLAIN_SCORE, CONTEXT_SCORE = 0.7, 1.0
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


@dataclass(frozen=True)
class Kind:
    name: str
    hint: str  # cheap test that a text may hold a match
    pattern: str
    context: str  # words that support a match

    def confirmed(self, hit: Column) -> Column:
        digits = F.regexp_replace(hit, "[^0-9]", "")
        match self.name:
            case "ip":
                octet = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
                return hit.rlike(rf"^{octet}(?:\.{octet}){{3}}$")
            case "card":
                return F.call_function("luhn_check", digits)  # its pattern allows 14 to 19 digits only
            case "phone":
                return F.length(digits).between(10, 15)
            case "iban":
                return _mod97(F.replace(hit, F.lit(" "), F.lit(""))) == 1
        return F.lit(True)


# In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "mail|contact|write|reply"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip|address|host|server|login"),
    Kind("card", "", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
         "card|visa|credit|payment|pay"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", "phone|call|tel|mobile|fax"),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}+)?(?![A-Za-z0-9])",
         "iban|account|bank|transfer"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _mod97(account: Column) -> Column:
    """Remainder of an account number: first four characters last, letters as 10 to 35."""
    moved = F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4))

    def add(total: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, total * 100 + code - 55).otherwise(total * 10 + code - 48) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def _spans(text: Column, hits: Column, rank: int) -> Column:
    """Confirmed matches of one kind with their place in the text, in code points."""
    kind = KINDS[rank]
    # Splitting at the same pattern gives the text between the matches.
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), hits.alias("hit"))

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        before = F.lower(F.right(part["gap"], F.lit(CONTEXT_CHARS)))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        end.alias("end"), F.when(before.rlike(rf"\b(?:{kind.context})"), CONTEXT_SCORE)
                        .otherwise(PLAIN_SCORE).alias("score"))
        found = F.when(F.coalesce(kind.confirmed(part["hit"]) & part["hit"].isNotNull(), F.lit(False)),
                       F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(SPAN).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    return F.when(F.size(hits) > 0, F.aggregate(parts, start, place, lambda s: s["found"])).otherwise(
        F.array().cast(SPAN))


def find_spans(docs: DataFrame, column: str = "pii_spans") -> DataFrame:
    """Add all spans of personal data in ``text``, ordered by start, then kind.

    A span has start and end (code points, end exclusive), kind and score. A null
    or empty text has none. All columns are kept; one named ``column`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hits = [F.when(text.contains(k.hint), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
            .otherwise(F.array().cast("array<string>")) for k in KINDS]
    kept = [F.col(f"doc.{name}") for name in docs.columns if name != column]
    found = docs.select(F.struct(*docs.columns).alias("doc"), text.alias("body"),
                        *(h.alias(f"hits{i}") for i, h in enumerate(hits)))
    spans = F.concat(*(_spans(F.col("body"), F.col(f"hits{i}"), i) for i in range(len(KINDS))))
    return found.select(*kept, F.array_sort(spans).alias(column))


def mask_spans(docs: DataFrame) -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind, as in ``<email>``.

    Overlapping spans become one mark. Columns and all other texts, null ones
    included, stay as they are; ``n_chars``, where present, follows the new text.
    """
    spans, text = F.col("found.spans"), F.col("found.text")

    def mask(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit("<"), span["kind"], F.lit(">")))
            .otherwise(state["out"]).alias("out"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), mask,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    with_spans = find_spans(docs.select(F.struct(*docs.columns).alias("doc"), "text"), "spans")
    changed = with_spans.select("doc", F.struct("text", "spans").alias("found")).select(
        "doc", F.when(F.size(spans) > 0, masked).otherwise(text).alias("text"), F.size(spans).alias("n"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n") > 0, F.length("text").cast(
        docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return changed.select(*(new[c].alias(c) if c in new else F.col(f"doc.{c}") for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and where each span lies.

    ``base_sha256`` covers the spans of the four base kinds, ``spans`` lists those
    of all kinds as kind:start:end, ``top_score`` is the surest span's score.
    """
    found = find_spans(documents(spark, tables_dir).select("doc_id", "text"))
    base = F.filter("pii_spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("pii_spans")).alias("spans"), count("iban"),
        F.array_max(F.transform("pii_spans", lambda s: s["score"])).alias("top_score"))
