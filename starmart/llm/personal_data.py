"""Finding personal data with rules and a boosted-tree filter of candidates.

Strict patterns with checks (Luhn digits, number ranges, digit counts) give the
base spans, which always stand. Beside them, generous generators propose
overlapping candidates: other spellings of addresses, numbers with any
separators. Gradient-boosted trees over the format and the context of a
candidate estimate whether it is valid once its spelling is made plain, and
those above a calibrated threshold are added.

The trees are fitted on a bounded sample of candidates and then written out as
one SQL expression, so that documents are searched, scored and reported in one
pass of built-in functions. A NULL text counts as empty, and repeated rows are
reported each. Without candidates of
both classes no model is fitted and the base spans are the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_columns import SPANS, let, match_spans, span_text
from starmart.sources.storage import fresh_folder

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts only where a run of its first characters starts or where
# the last match ended, and never gives characters back: the matches are those
# of the plain pattern, without its quadratic search through long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Generators of candidates: the kind they propose, and their pattern.
GENERATORS = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++"),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:[.:][0-9]++){3,}+"),
    ("card", r"[0-9](?:[\x20./-]{0,2}[0-9]){12,}+"),
    ("phone", r"[+(]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9]){6,}+"),
)
CONTEXT = 24
"""Code points before and after a candidate that its features look at."""
SAMPLE = 20_000
"""Candidates at most that the trees are fitted on."""
PRECISION = 0.98
"""Share of confirmed candidates among all above the threshold, on those held out."""

#: Features of a candidate ``c``: its format, and what stands around it.
FEATURES = (
    "length(c.value)",
    "length(regexp_replace(c.value, '[^0-9]+', ''))",
    "length(regexp_replace(c.value, '[^.]+', ''))",
    "length(regexp_replace(c.value, '[^ ()/:-]+', ''))",
    "length(regexp_replace(c.value, '[^A-Za-z]+', ''))",
    "if(startswith(c.value, '+'), 1, 0)",
    "if(contains(c.value, '@'), 1, 0)",
    "if(rlike(lower(c.around), 'mail|contact|write to'), 1, 0)",
    "if(rlike(lower(c.around), 'phone|call|mobile|tel[.: ]|fax'), 1, 0)",
    "if(rlike(lower(c.around), 'card|visa|credit|payment'), 1, 0)",
    "if(rlike(lower(c.around), 'version|isbn|order|invoice|page'), 1, 0)",
    "length(regexp_replace(c.around, '[^0-9]+', ''))",
    "array_position(array('email', 'ip', 'card', 'phone'), c.kind)",
)


@dataclass(frozen=True)
class CandidateFilter:
    """Boosted trees as SQL over a candidate ``c``, and the margin above which it is added."""

    margin: str
    threshold: float


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _n_digits(span: Column) -> Column:
    return F.length(_digits(span["value"]))


def _byte(number: Column) -> Column:
    plain = F.regexp_replace(number, "^0+", "")
    return (F.length(plain) <= 3) & (F.coalesce(plain.try_cast("int"), F.lit(0)) <= 255)


def base_spans(text: Column) -> dict[str, Column]:
    """The strict spans of each kind. A match that fails its check is dropped, not retried."""
    return {
        "email": match_spans(text, EMAIL, "email"),
        "ip": F.filter(match_spans(text, IP, "ip"), lambda s: F.forall(F.split(s["value"], r"\."), _byte)),
        "card": F.filter(match_spans(text, CARD, "card"), lambda s: _n_digits(s).between(14, 19) & F.call_function("luhn_check", _digits(s["value"]))),
        "phone": F.filter(match_spans(text, PHONE, "phone"), lambda s: _n_digits(s).between(10, 15)),
    }


def _searched(docs: DataFrame) -> DataFrame:
    """Each document with its base spans by kind and its other candidates with their surroundings."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("*", *[spans.alias(kind) for kind, spans in base_spans(F.col("text")).items()])
    proposed = F.concat(*[match_spans(F.col("text"), pattern, kind) for kind, pattern in GENERATORS])
    text = F.col("text")

    def described(c: Column, base: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), c["start"] + 1 - CONTEXT).cast("int"), F.least(c["start"], F.lit(CONTEXT)).cast("int"))
        after = F.substring(text, (c["end"] + 1).cast("int"), F.lit(CONTEXT))
        confirmed = F.exists(base, lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"]))
        return F.struct(*[c[f].alias(f) for f in ("start", "end", "kind", "value")], F.concat(before, F.lit(" | "), after).alias("around"), confirmed.alias("confirmed"))

    candidates = let(F.concat(*KINDS), lambda base: F.transform(proposed, lambda c: described(c, base)))
    return found.select("doc_id", *KINDS, candidates.alias("candidates"))


def _tree_sql(node, inputs) -> str:
    """A fitted tree as nested SQL conditions on the features, given as SQL."""
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction()))
    split = node.split()
    return f"if({inputs[split.featureIndex()]} <= {float(split.threshold())!r}D, {_tree_sql(node.leftChild(), inputs)}, {_tree_sql(node.rightChild(), inputs)})"


def is_personal(kind: Column, value: Column) -> Column:
    """Whether a candidate is valid of its kind once its spelling is made plain.

    Separators and written-out signs do not count: an address must read as one,
    a card number pass Luhn's check, and a phone number have 10 to 15 digits in
    the groups that people write, or a leading plus, and not be a date or an IP.
    """
    signs = F.regexp_replace(F.regexp_replace(value, r"\x20?[(\[]at[)\]]\x20?", "@"), r"\x20?[(\[]dot[)\]]\x20?", ".")
    email = F.replace(signs, F.lit(" "), F.lit("")).rlike(r"^[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++$")
    parts = F.split(value, "[.:]")
    ip = (F.size(parts) == 4) & F.forall(parts, _byte)
    digits = _digits(value)
    card = F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    grouped = value.rlike(r"^[+(]|^[0-9]{2,4}(?:[\x20()./-]{1,3}[0-9]{2,4}){2,}$") & ~value.rlike(r"^(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-]|^[0-9]+(?:\.[0-9]+){3}$")
    phone = F.length(digits).between(10, 15) & grouped
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).otherwise(phone)


def fit_filter(searched: DataFrame) -> CandidateFilter | None:
    """Fits the trees on a sample of four fifths of the candidates and calibrates the threshold on all others.

    The features of all candidates are written once to the shared work folder,
    so that the texts are not searched again for the calibration.
    """
    spark = searched.sparkSession
    names = [f"f{i}" for i in range(len(FEATURES))]
    features = [F.expr(f).cast("double").alias(name) for name, f in zip(names, FEATURES, strict=True)]
    draw = F.xxhash64("doc_id", "c.start", "c.kind")
    label = F.coalesce(is_personal(F.col("c.kind"), F.col("c.value")), F.lit(False)).cast("double")
    folder = fresh_folder(spark, "candidates")
    searched.select("doc_id", F.explode("candidates").alias("c")).select(*features, label.alias("label"), draw.alias("draw")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    fold = F.pmod("draw", F.lit(5)) == 0
    sample = rows.where(~fold).orderBy("draw").limit(SAMPLE).cache()
    if sample.select("label").distinct().count() < 2:
        sample.unpersist()
        return None
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample).select("features", "label")
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(vectors)
    sample.unpersist()
    trees = list(zip(model.trees, model.treeWeights, strict=True))

    def margin(inputs: list[str] | tuple[str, ...]) -> str:
        return " + ".join(f"{weight!r}D * ({_tree_sql(tree._call_java('rootNode'), inputs)})" for tree, weight in trees)

    cell = F.floor(F.expr(margin(names)) * 50).alias("cell")  # margins are bounded, so there are few cells
    bins = rows.where(fold).groupBy(cell).agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("cell")).collect()
    good = n = 0
    threshold = float("inf")
    for b in bins:
        good, n = good + b["good"], n + b["n"]
        if good >= PRECISION * (n + 2):  # few candidates prove little
            threshold = b["cell"] / 50
    return CandidateFilter(margin(FEATURES), threshold) if threshold < float("inf") else None


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` is the digest of the strict spans as text; ``spans`` lists
    those and the added ones, which start with the kind that their generator
    proposes. A candidate that overlaps a strict span adds nothing to it.
    """
    searched = _searched(docs)
    model = fit_filter(searched)
    added = F.array().cast(SPANS)
    if model:
        added = F.expr(f"""transform(filter(candidates, c -> not c.confirmed and ({model.margin}) >= {model.threshold!r}D),
                           c -> struct(c.start, c.end, c.kind, c.value))""").cast(SPANS)
    found = searched.select("doc_id", *KINDS, added.alias("added"))
    every = [F.col(kind) if not model else F.concat(kind, _of_kind(F.col("added"), kind)) for kind in KINDS]
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(F.concat(*KINDS)), 256).alias("base_sha256"), span_text(F.concat(*every)).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
