"""Find personal data with pattern rules and boosted trees, in built-in functions on the texts.

Generators propose spans: exact patterns for e-mail and IP addresses, payment cards
and phone numbers, and a loose one for any code-like token, local phone numbers, social
security numbers and IBANs among them. The exact ones are checked (digit counts, ranges,
Luhn) and stand. Of the loose ones, those whose format and preceding words are telling
are taken. From these, gradient-boosted trees learn to find others that look alike; those
above a threshold calibrated on held-back candidates are added. Neither is, where an exact
span is there already. Only the short spans are shuffled, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.side_table import side_table, write_sorted
from tracklake.session import materialize

KINDS = ["email", "ip", "card", "phone", "code"]
# Possessive repeats and the looks behind keep the time in proportion to the text; they don't change what matches.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Numbers and IBANs written in groups, then any token with a digit after at most three prefixes such as "sk_live_".
    "code": (r"(?<![A-Za-z0-9])(?:(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![A-Za-z0-9]|[-_./:][A-Za-z0-9])"
             r"|[0-9]{3}\x20[0-9]{2}\x20[0-9]{4}(?![A-Za-z0-9]|[-_./:][A-Za-z0-9])"
             r"|[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
             r"|(?=(?:[A-Za-z]++[-_]){0,3}+[A-Za-z]*+[0-9])[A-Za-z0-9](?:[A-Za-z0-9]|[-_./:](?=[A-Za-z0-9])){7,}+)"),
}
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
_SECRET_BEFORE = r"(?i)(?:token|key|secret|passw(?:or)?d|pwd|credentials?)[\x20\"']*[:=][\x20\"']*$"
_PERSON_BEFORE = r"(?i)(?:phone|tel|mobile|call|fax|card|account|iban|ssn|passport|born|birth|id|contact)[^A-Za-z]*$"
_SECRET_WORD = r"(?i)token|key|secret|passw|pwd|credential"
_KEY = r"^(?:gh[oprsu]_|github_pat_|glpat-|[prs]k_(?:live|test)_|sk-|xox[abeprs]-|npm_|hf_|AKIA|ASIA|AIza)[A-Za-z0-9_-]{16,}$"
_LOCAL_PHONE = r"^(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}$"
_SSN = r"^(?!000|666|9)[0-9]{3}([\x20-])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}$"
_IBAN = r"^[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}$"
# A word for what follows, with up to three short words between, as in "call me at".
_NEAR = r"(?:[^\p{L}]+\p{L}{1,6}){0,3}[^\p{L}]*$"
_PHONE_BEFORE = r"(?iu)(?:phone|tel|tél|telefon|tel[eé]fono|mobile?|m[oó]vil|portable|handy|cell|call|text|fax|contact|rufnummer)" + _NEAR
_SSN_BEFORE = r"(?i)(?:ssn|social\x20security|soc\.?\x20sec)" + _NEAR
_IBAN_BEFORE = r"(?i)(?:iban|account|konto|compte|cuenta)" + _NEAR
CONTEXT = 24


def _proposals(text: Column, kind: str, there: Column) -> Column:
    """``kind, place, gap, span, before`` for each match; ``gap`` counts the characters since the last one."""
    pattern = F.lit(_PATTERNS[kind])
    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("span"), F.split(text, _PATTERNS[kind], -1).alias("gap"))
    shaped = F.transform(F.filter(found, lambda x: x["span"].isNotNull()), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.length(x["gap"]).alias("gap"), x["span"].alias("span"),
        F.right(x["gap"], F.lit(CONTEXT)).alias("before")))
    return F.when(there, shaped).otherwise(F.array().cast("array<struct<kind:string,place:int,gap:int,span:string,before:string>>"))


def _is_exact(kind: Column, span: Column) -> Column:
    digits = F.regexp_replace(span, "[^0-9]", "")
    return ((kind == "email") | ((kind == "ip") & span.rlike(_IP_PARTS))
            | ((kind == "card") & F.length(digits).between(14, 19) & F.expr("luhn_check(regexp_replace(span, '[^0-9]', ''))"))
            | ((kind == "phone") & F.length(digits).between(10, 15)))


def _iban_holds(span: Column) -> Column:
    """Whether the span has an IBAN's form and its check digits hold."""
    plain = F.replace(span, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = lambda x: F.when(x.rlike("^[0-9]$"), F.ascii(x) - 48).otherwise(F.ascii(x) - 55)
    rest = F.aggregate(F.filter(turned, lambda x: x != ""), F.lit(0), lambda done, x: ((done * F.when(x.rlike("^[0-9]$"), 10).otherwise(100) + value(x)) % 97).cast("int"))
    return F.when(span.rlike(_IBAN), rest == 1).otherwise(F.lit(False))


def _is_telling(span: Column, before: Column) -> Column:
    """Whether a code's format and the words before it show that it is personal or secret."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    return (before.rlike(_SECRET_BEFORE) | span.rlike(_KEY) | span.rlike(_IP_PARTS) | _iban_holds(span)
            | (F.length(digits).between(14, 19) & F.expr("luhn_check(regexp_replace(span, '[^0-9]', ''))") & ~span.rlike("[A-Za-z]"))
            | (before.rlike(r"\+$") & F.length(digits).between(10, 15))
            | (span.rlike(_LOCAL_PHONE) & before.rlike(_PHONE_BEFORE)) | (span.rlike(_SSN) & before.rlike(_SSN_BEFORE))
            | (span.rlike(_IBAN) & before.rlike(_IBAN_BEFORE)))


def _features() -> dict[str, Column]:
    """Numbers that describe a proposed span's format and what stands before it."""
    span, before = F.col("span"), F.col("before")
    count = lambda kept: F.length(F.regexp_replace(span, f"[^{kept}]", "")).cast("double")
    return {
        "f_length": F.length(span).cast("double"), "f_digits": count("0-9"), "f_upper": count("A-Z"), "f_hex": count("0-9a-f"),
        "f_separators": count("-_./:"), "f_dots": count("."),
        "f_luhn": F.expr("cast(luhn_check(regexp_replace(span, '[^0-9]', '')) as double)"),
        "f_local_phone": span.rlike(_LOCAL_PHONE).cast("double"), "f_ssn": span.rlike(_SSN).cast("double"), "f_iban": span.rlike(_IBAN).cast("double"),
        "f_secret_word": before.rlike(_SECRET_WORD).cast("double"), "f_person_before": before.rlike(_PERSON_BEFORE).cast("double"),
        "f_quote_before": F.right(before, F.lit(1)).isin("\"", "'", "=").cast("double"),
        "f_path_before": before.rlike(r"[/\\.?&#]$").cast("double"),
    }


@dataclass
class CodeModel:
    """The trees, and the score from which a code counts as personal; no trees where there was nothing to learn."""

    trees: GBTClassificationModel | None
    threshold: float

    def select(self, codes: DataFrame) -> DataFrame:
        """The proposed codes that count as personal."""
        telling = _is_telling(F.col("span"), F.col("before"))
        if self.trees is None:
            return codes.where(telling)
        return _scored(self.trees, codes).where(telling | (F.col("p") >= self.threshold)).select(*codes.columns)


def _assembled(codes: DataFrame) -> DataFrame:
    features = _features()
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(codes.withColumns(features))


def _scored(trees: GBTClassificationModel, codes: DataFrame) -> DataFrame:
    return trees.transform(_assembled(codes)).withColumn("p", vector_to_array("probability")[1])


def fit_code_model(codes: DataFrame, precision: float = 0.95) -> CodeModel:
    """Learn which codes are personal from all proposed ones.

    Codes with a telling format and context are the positive examples, the others
    the negative ones. A fifth is held back to find the
    lowest score from which at least ``precision`` of the codes are positive.
    """
    labels = {"label": _is_telling(F.col("span"), F.col("before")).cast("double"), "held": F.pmod(F.xxhash64("before", "span", F.lit(1)), F.lit(5)) == 0}
    labelled = materialize(codes.select("span", "before").withColumns(labels), "labelled-codes")
    classes = labelled.groupBy("held").agg(F.countDistinct("label").alias("n")).collect()
    if {row.held: row.n for row in classes} != {True: 2, False: 2}:
        return CodeModel(None, 1.0)
    trees = GBTClassifier(maxIter=12, maxDepth=3, seed=7).fit(_assembled(labelled.where("not held")).select("features", "label"))
    steps = (_scored(trees, labelled.where("held")).groupBy(F.floor(F.col("p") * 100).alias("step"))
             .agg(F.count("*").alias("n"), F.sum("label").alias("good")).collect())
    threshold, n, good = 1.01, 0, 0.0
    for row in sorted(steps, reverse=True):
        n, good = n + row.n, good + row.good
        if good >= precision * n:
            threshold = row.step / 100
    return CodeModel(trees, threshold)


def _found(rows: DataFrame) -> DataFrame:
    """``row, start, order, kind, end, exact`` for each span in the rows (``row, text``); ``order`` is the kind's place in ``KINDS``."""
    text, digit = F.coalesce(F.col("text"), F.lit("")), F.col("text").rlike("[0-9]")
    there = {"email": F.contains(text, F.lit("@")), "ip": digit, "card": digit, "phone": F.contains(text, F.lit("+")), "code": digit}
    proposed = rows.select("row", F.explode(F.concat(*[_proposals(text, kind, there[kind]) for kind in KINDS])).alias("found"))
    order = {kind: place for place, kind in enumerate(KINDS)}
    proposed = materialize(proposed.select("row", "found.*"), "personal-data")

    before = Window.partitionBy("row", "kind").orderBy("place")
    kind_order = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[F.col("kind")]
    placed = (proposed.withColumn("end", F.sum(F.col("gap") + F.length("span")).over(before))
              .withColumn("start", F.col("end") - F.length("span")).withColumn("order", kind_order)
              .withColumn("exact", F.coalesce(_is_exact(F.col("kind"), F.col("span")), F.lit(False))))
    codes = placed.where("kind = 'code'")
    model = fit_code_model(proposed.where("kind = 'code'"))
    kept = placed.where("exact").unionByName(model.select(codes))

    # A code gives way to an exact span that it touches: one that begins earlier and reaches it, or the next one.
    exact_end, exact_start = F.when(F.col("exact"), F.col("end")), F.when(F.col("exact"), F.col("start"))
    line = Window.partitionBy("row").orderBy("start", "order")
    kept = (kept.withColumn("reached", F.max(exact_end).over(line.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("next", F.first(exact_start, ignorenulls=True).over(line.rowsBetween(1, Window.unboundedFollowing))))
    free = F.col("exact") | ((F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce(F.col("next"), F.col("end")) >= F.col("end")))
    return kept.where(free).select("row", "start", "order", "kind", "end", "exact")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns ``doc_id, spans`` for every row: structs of ``start, kind, end, exact`` in order of place.

    Places count characters, ``end`` is exclusive. ``kind`` is one of ``KINDS``; a
    ``code`` was chosen by its format and context or by the trees, the others by exact rules. Null and empty
    texts have no spans, and repeated rows give repeated results.
    """
    # Written once, as a second run of the plan could number the rows in another way.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), "numbered-texts")
    spans = _found(rows).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "order", "kind", "end", "exact"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with all its columns and every span in the text replaced by its kind, as in ``[email]``.

    Tasks look the spans up in a table sorted by row, so the texts stay where they are.
    """
    number = "row number of redact_personal_data"
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-texts")
    spans = _found(rows.select(F.col(number).alias("row"), F.col(text_column).alias("text")))
    files = tuple(write_sorted(spans.select("row", "start", "end", F.col("order").cast("long")), "row", "personal-spans"))

    @F.arrow_udf("array<struct<start:long,kind:string,end:long>>")
    def spans_of(numbers: pa.Array) -> pa.Array:
        table = side_table(files)
        owner, place = table.matches("row", numbers.to_numpy())
        start, end, kind = (table.take(name, place) for name in ("start", "end", "order"))
        order = np.lexsort((kind, start, owner))
        found = pa.StructArray.from_arrays([pa.array(start[order]), pa.array(KINDS).take(pa.array(kind[order])), pa.array(end[order])], ["start", "kind", "end"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(numbers) + 1)), pa.int32()), found)

    rows = rows.withColumn(f"spans by {number}", spans_of(F.col(number)))
    text = redact(F.col(text_column), F.col(f"`spans by {number}`"))
    return rows.withColumn(text_column, text).select(*[F.col(f"`{name}`") for name in docs.columns])


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets, as in ``[email]``; overlapping spans are replaced together."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done, span):
        free = span["start"] >= done["at"]
        added = F.array(F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(free, F.concat(done["parts"], added)).otherwise(done["parts"]).alias("parts"))

    cut = F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
