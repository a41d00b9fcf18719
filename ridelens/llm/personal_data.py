"""Finding and redacting personal data: strict patterns plus boosted trees over loose candidates.

Strict patterns with checks (Luhn digits, address parts, digit counts) find the
certain spans, which are always kept.  Loose generators then propose anything of
a similar look, overlaps included: addresses written with ``(at)``, numbers
without a country sign, cards with a mistyped digit.  Some of them are certainly
something else: dates, versions, amounts, digits inside a longer word.  Gradient-boosted
trees learn from the corpus itself to tell the certain spans from those by shape and
surroundings, without the marks that only the strict patterns ask for.  A score
threshold per kind, calibrated on texts the trees did not see, decides which of the
candidates that are neither are redacted too: each half of the texts is scored by
trees that learned from the other half.

Everything is DataFrame functions and Spark ML.  Candidates are described by small
whole numbers, so training groups all of them into a bounded table of counts and
the outcome is a list of accepted descriptions: applying it needs no join and no
shuffle, only the row itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
#: Share of certain spans among all candidates of known nature above a kind's threshold.
MIN_PRECISION = 0.98

# A run of characters is only tried from its first one or from the end of the last match:
# later starts would meet the same end, and long runs would take quadratic time.
_LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:(?:\.|\[\.\]|\(\.\))[0-9]++){3}+",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20.-]?[0-9]){12,}+",
    "phone": r"\+?\(?[0-9][\x20().0-9-]{6,}[0-9]",
}
_HINTS = {
    "email": r"(?i)mail|write|contact", "ip": r"(?i)\bip\b|host|address|server",
    "card": r"(?i)card|visa|pay|credit", "phone": r"(?i)phone|tel|call|fax|mobile|whatsapp",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Ways to write a sign of an address so that programs do not see it.
_DISGUISED = {"email": {r"\x20?[(\[]at[)\]]\x20?": "@", r"\x20?[(\[]dot[)\]]\x20?": "."}, "ip": {r"\[\.\]|\(\.\)": "."}}
_YEAR, _MONTH, _DAY = "(?:19|20)[0-9]{2}", "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
#: Numbers that are no phone or card: dates, spans of years, versions and addresses, amounts and fractions.
_OTHER_NUMBER = "^(?:" + "|".join([
    rf"{_YEAR}([-.\x20]?){_MONTH}\1{_DAY}(?:[^0-9].*)?", rf"{_DAY}([-.\x20]){_MONTH}\2{_YEAR}(?:[^0-9].*)?",
    rf"{_YEAR}\x20?-\x20?{_YEAR}", r"[0-9]+(?:\.[0-9]+){3}", r"[0-9]{1,3}(?:\.[0-9]{3})+", r"[0-9]+\.[0-9]+"]) + ")$"
#: Levels of each number that describes a candidate.
_LEVELS = {"digits": 24, "separators": 16, "before": 4, "after": 4, "hint": 2, "varied": 2}
_SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _certain(kind: str, value: Column) -> Column:
    """Whether a match of a kind's strict pattern passes its check."""
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _strict(kind: str, value: Column) -> Column:
    """Whether a candidate, taken on its own, is a certain span of its kind."""
    return value.rlike(f"^(?:{STRICT[kind]})$") & _certain(kind, value)


def _plain(kind: str, value: Column) -> Column:
    """The value with disguised signs written out."""
    for pattern, sign in _DISGUISED.get(kind, {}).items():
        value = F.regexp_replace(value, pattern, sign)
    return value


def _refuted(kind: str, span: Column) -> Column:
    """Whether a candidate is certainly something else than its kind."""
    value = _plain(kind, span["value"])
    if kind == "email":
        return ~value.rlike(r"\.[A-Za-z][A-Za-z0-9-]+$")
    inside_word = span["before"].rlike("[A-Za-z_]$") | span["after"].rlike("^[A-Za-z_]")
    if kind == "ip":
        return inside_word | ~_certain(kind, value)
    fewest, most = {"card": (13, 19), "phone": (7, 15)}[kind]
    return inside_word | value.rlike(_OTHER_NUMBER) | ~F.length(_digits(value)).between(fewest, most)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once: a one-element array binds it to a name."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """A bound array cut into about as many blocks as each has elements.

    Going through blocks keeps work on a text with very many spans far below the square of their number.
    """
    width = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), width),
                       lambda at: F.slice(values, at + 1, width))


def _running_sums(lengths: Column) -> Column:
    """Sums of the first 0, 1, 2 ... elements."""
    def add_block(done: Column, block: Column) -> Column:
        return F.concat(done, F.aggregate(
            block, F.array(F.element_at(done, -1)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)),
            lambda sums: F.slice(sums, 2, F.size(sums))))

    return _bound(lengths, lambda bound: F.aggregate(_blocks(bound), F.array(F.lit(0)), add_block))


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with their code-point positions and the text around them.

    Positions follow from the lengths of the matches and of the gaps between them.
    """
    pair = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                    F.split(text, pattern, -1).alias("gaps"))

    def spans(both: Column) -> Column:
        # Where each match ends: a running sum over the lengths of gaps and matches.
        ends = _running_sums(F.transform(both["values"], lambda value, i: F.length(value) + F.length(both["gaps"][i])))
        placed = F.struct(both["values"].alias("values"), both["gaps"].alias("gaps"), ends.alias("ends"))
        return _bound(placed, lambda all_: F.transform(all_["values"], lambda value, i: F.struct(
            (all_["ends"][i + 1] - F.length(value)).alias("start"), all_["ends"][i + 1].alias("end"),
            value.alias("value"), F.substring(all_["gaps"][i], -16, 16).alias("before"),
            F.substring(all_["gaps"][i + 1], 1, 2).alias("after"))))

    return _bound(pair, spans)


def _neighbour(character: Column) -> Column:
    return (F.when(character.rlike(r"^\s?$"), 0).when(character.rlike(r"^\p{L}$"), 1)
            .when(character.rlike("^[0-9]$"), 2).otherwise(3))


def _description(kind: str, span: Column) -> Column:
    """Shape and surroundings of a candidate as one whole number."""
    value = _plain(kind, span["value"])
    digits = _digits(value)
    separators = sum((F.when(F.contains(value, F.lit(sign)), weight).otherwise(0)
                      for sign, weight in ((" ", 1), ("-", 2), (".", 4), ("(", 8))), F.lit(0))
    numbers = {
        "digits": F.least(F.length(digits), F.lit(23)),
        "separators": separators,
        "before": _neighbour(F.substring(span["before"], -1, 1)),
        "after": _neighbour(F.substring(span["after"], 1, 1)),
        "hint": span["before"].rlike(_HINTS[kind]).cast("int"),
        "varied": (F.size(F.array_distinct(F.split(F.substring(digits, 1, 24), ""))) > 3).cast("int"),
    }
    code = F.lit(KINDS.index(kind))
    for name, levels in _LEVELS.items():
        code = code * levels + numbers[name]
    return code


def _certain_spans(kind: str, matches: Column) -> Column:
    number = F.lit(KINDS.index(kind))
    return F.transform(F.filter(matches, lambda s: _certain(kind, s["value"])),
                       lambda s: F.struct(number.alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _described_spans(kind: str, matches: Column) -> Column:
    number = F.lit(KINDS.index(kind))
    return F.transform(matches, lambda s: F.struct(
        number.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _description(kind, s).alias("code"),
        F.when(_strict(kind, s["value"]), 1).when(_refuted(kind, s), 0).alias("label")))


def with_candidates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``certain`` (kind, start, end) and ``candidates`` to every row.

    Candidates also have a code and a label: 1 for a certain span, 0 for something else, null if that is open.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    numeric, named = text.rlike("[0-9]{2}|[0-9][ ().-]"), text.rlike(r"@|[(\[]at[)\]]")
    nothing = F.array().cast(f"array<{_SPAN}>")
    strict = {kind: F.when(named if kind == "email" else numeric, located(text, STRICT[kind])).otherwise(nothing)
              for kind in KINDS}
    loose = {kind: F.when(named if kind == "email" else numeric, located(text, LOOSE[kind])).otherwise(nothing)
             for kind in KINDS}
    certain = F.concat(*[_certain_spans(kind, strict[kind]) for kind in KINDS])
    candidates = F.concat(*[_described_spans(kind, loose[kind]) for kind in KINDS])
    return docs.withColumn("certain", certain).withColumn("candidates", candidates)


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _scores(counts: DataFrame, fold: int, labels: set[int], trees: int) -> dict[int, float]:
    """Score of every description by trees that learned from the labelled candidates of one half of the texts."""
    codes = counts.select("code", "features").dropDuplicates(["code"])
    if len(labels) < 2:
        return {row["code"]: float(1 in labels) for row in codes.select("code").collect()}
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=trees, maxDepth=4, minInstancesPerNode=1,
                          seed=3).fit(counts.where((F.col("fold") == fold) & F.col("label").isNotNull()))
    scored = model.transform(codes).select("code", vector_to_array("probability")[1].alias("score"))
    return {row["code"]: row["score"] for row in scored.collect()}


def _lowest_score(known: list[tuple[float, int, float]], min_precision: float) -> float:
    """Score above which enough of the ``known`` candidates (score, label, weight) are certain spans; at least a half."""
    by_score: dict[float, list[float]] = {}
    for score, label, weight in known:
        by_score.setdefault(score, [0.0, 0.0])[label] += weight
    scores = sorted((score for score in by_score if score > 0.5), reverse=True)
    others = hits = 0.0
    reached = 0
    for at, score in enumerate(scores, 1):
        others, hits = others + by_score[score][0], hits + by_score[score][1]
        if hits >= min_precision * (hits + others):
            reached = at
    return scores[reached] if reached < len(scores) else 0.5


def accepted_codes(found: DataFrame, fold: Column, min_precision: float = MIN_PRECISION, trees: int = 10) -> list[int]:
    """Descriptions whose open candidates are redacted, learned from the labelled ones in ``found``.

    ``fold`` (0 or 1) splits the texts into halves.  Trees that learned from one half
    score the labelled candidates of the other, which gives each kind its threshold;
    a description counts with the mean of both scores.  A half without labelled
    candidates has no say.  A kind without any certain span gives no descriptions.
    Where nothing is known to be something else, all descriptions of the other kinds
    are accepted.
    """
    checkpoint_dir(found.sparkSession)
    seen = found.select(fold.alias("fold"), F.explode(F.transform("candidates", lambda c: F.struct(
        c["kind"].alias("kind"), c["code"].alias("code"), c["label"].alias("label")))).alias("c"))
    # At most as many rows as there are descriptions, for each fold and label.
    counts = (seen.groupBy("fold", "c.kind", "c.code", "c.label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
              .coalesce(1))
    rest = F.col("code")
    for name, levels in reversed(_LEVELS.items()):
        counts = counts.withColumn(name, (rest % levels).cast("double"))
        rest = F.floor(rest / levels)
    counts = VectorAssembler(inputCols=["kind", *_LEVELS], outputCol="features").transform(counts).checkpoint()
    known = counts.where("label is not null").select("fold", "kind", "code", "label", "weight").collect()
    labels = {half: {row["label"] for row in known if row["fold"] == half} for half in (0, 1)}
    scores = {half: _scores(counts, half, labels[half], trees) for half in (0, 1) if labels[half]}
    accepted = []
    for kind in sorted({row["kind"] for row in known if row["label"] == 1}):
        lowest = _lowest_score([(scores[1 - row["fold"]][row["code"]], row["label"], row["weight"]) for row in known
                                if row["kind"] == kind and 1 - row["fold"] in scores], min_precision)
        codes = [row["code"] for row in counts.where(F.col("kind") == kind).select("code").distinct().collect()]
        accepted += [code for code in sorted(codes) if sum(s[code] for s in scores.values()) / len(scores) > lowest]
    return accepted


def with_spans(found: DataFrame, codes: list[int]) -> DataFrame:
    """Replace ``candidates`` by ``spans``: the certain ones and every accepted open one apart from them."""
    wanted = F.array(*[F.lit(code) for code in codes]).cast("array<int>")
    blocks = _bound(F.col("certain"), lambda certain: F.transform(_blocks(certain), lambda block: F.struct(
        F.array_min(F.transform(block, lambda s: s["start"])).alias("start"),
        F.array_max(F.transform(block, lambda s: s["end"])).alias("end"), block.alias("spans"))))
    added = _bound(blocks, lambda certain: F.transform(
        F.filter("candidates", lambda c: c["label"].isNull() & F.array_contains(wanted, c["code"])
                 & ~F.exists(certain, lambda b: F.coalesce(_overlaps(b, c), F.lit(False))
                             & F.exists(b["spans"], lambda s: _overlaps(s, c)))),
        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))
    return found.withColumn("spans", F.array_sort(F.concat("certain", added))).drop("candidates")


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text).

    Returns ``doc_id``, the number of certain spans per kind, ``base_sha256`` of
    the certain spans written as ``kind:start:end``, and ``spans``, all spans
    written so.  Positions count code points, ends exclusive.  A null text is
    empty and has no spans; repeated rows give repeated results.
    """
    checkpoint_dir(docs.sparkSession)
    found = with_candidates(docs.select("doc_id", "text")).drop("text").checkpoint()
    spans = with_spans(found, accepted_codes(found, _fold("doc_id")))
    kinds = F.transform("certain", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _only(i)))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(_listed("certain"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def _only(wanted: int):
    return lambda kind: F.when(kind == wanted, kind)


def _fold(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(2))


def _redacted(text: Column, spans: Column) -> Column:
    """``text`` with the kind in place of each span; ``spans`` (start, end, kind) are in order of their start."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def replace(done: Column, span: Column) -> Column:
        # ``part`` is the text from ``begin`` on as far as the block of spans goes.
        kept = F.concat(done["text"], F.substring(done["part"], done["at"] - done["begin"] + 1, span["start"] - done["at"]),
                        names[span["kind"]])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["text"]).otherwise(kept).alias("text"),
                        done["begin"].alias("begin"), done["part"].alias("part"))

    def replace_block(done: Column, block: Column) -> Column:
        last = F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), F.lit(0))
        begin = F.struct(done["at"].alias("at"), F.lit("").alias("text"), done["at"].alias("begin"),
                         F.substring(text, done["at"] + 1, F.greatest(last - done["at"], F.lit(0))).alias("part"))
        return F.aggregate(block, begin, replace, lambda part: F.struct(
            part["at"].alias("at"), F.concat(done["text"], part["text"]).alias("text")))

    return _bound(spans, lambda bound: F.aggregate(
        _blocks(bound), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace_block,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))))


def redact_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace every span of personal data in the text by its kind in brackets; other columns stay, whatever their names.

    Where spans overlap, the first one's kind stands for all of them.
    """
    columns = {name: F.col(f"`{name}`") for name in docs.columns}
    texts = docs.select(columns[id_column].alias("id"), columns[text_column].alias("text"))
    codes = accepted_codes(with_candidates(texts), _fold("id"))
    # The caller's columns travel in one struct, apart from the ones added here.
    rows = docs.select(F.struct(*columns.values()).alias("row"), columns[text_column].alias("text"))
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    redacted = F.when(F.size("spans") > 0, _redacted(F.col("text"), by_start)).otherwise(F.col("text"))
    return with_spans(with_candidates(rows), codes).select(
        *[(redacted if name == text_column else F.col("row").getField(name)).alias(name) for name in columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
