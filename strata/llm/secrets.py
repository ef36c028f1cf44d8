"""Secrets in documents: candidate strings judged by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stage, without

NAMES = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|credentials?|auth)"
# The whole value after a credential's name, at any length: up to the closing
# quote, or to the next space without the punctuation before it. The shorter
# looks behind come first, as they rule out most places.
NAMED = (
    r"(?<=[:=\s\"'`])(?<=[:=]\s{0,4}[\"'`]?)(?<=" + NAMES + r"[\"']?\s{0,4}[:=]{1,2}\s{0,4}[\"'`]?)"
    r"(?:(?<=\")[^\"\r\n]++|(?<=')[^'\r\n]++|(?<=`)[^`\r\n]++|(?<![\"'`])[^\s\"'`:=][^\s\"'`]*(?<![,;.)\]}]))"
)
# Runs of characters that keys and tokens are made of, without a name before
# "=". The match can't start within a run, and it never gives characters back.
RUN = (
    r"(?:(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/_.-]{18}[A-Za-z0-9+/_=.-]{2})|(?<=[A-Za-z0-9_]=)(?=[A-Za-z0-9+/_.-]{12}))"
    r"[A-Za-z0-9+/_.-]++(?!(?<=" + NAMES + r")[\"']?\s{0,4}[:=])(?:={1,2}(?![A-Za-z0-9+/_=.-]))?+"
)
# A whole block that holds a private key, and the password inside an address.
BLOCK = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
ADDRESS = r"(?<=:)(?<=://[^\s/:@\"']{0,64}:)[^\s/@\"']++(?=@)"
CANDIDATE = "|".join([BLOCK, ADDRESS, NAMED, RUN])
CONTEXT = 48
TRAINING_ROWS = 20_000
TREES = 30

# Words and word parts that names, paths and identifiers are made of.
DICTIONARY = (
    "access account admin api app auth base build cache client cloud code commit common config content core data "
    "date default dev doc email error example file git group hash home host html http image index info input item "
    "json key lib link list local log main manager message model module name net node object output package page "
    "path private public query release report request response root script secret server service session source "
    "src static string system table target temp test text time token type update user util value version web "
    "and for from that the this with ing tion ment able ness lich keit heit ung eaux elle ción mente"
)
SECRET_WORDS = NAMES + r"[\"']?\s*[:=]{1,2}"
OTHER_WORDS = r"(?i)(commit|sha1|sha256|md5|checksum|digest|revision|uuid|id|etag)[\"']?\s*[:=]?\s*[\"']?$"
FEATURES = (
    "length", "changes", "digits", "capitals", "distinct", "hex", "words", "path", "quoted", "named", "other", "repeated",
    "signs", "code", "filler", "lower", "address", "block",
)


def find_candidates(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """A row for each candidate string with the text right before and after.

    ``number`` counts the candidates of a text from 0. Texts are cut at the
    candidates, so what lies between two of them is the context of both. Null
    and empty texts have none.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("number", "candidate", "before", "after")]
    found = docs.select(*names, F.col(text_col).alias("_text")).withColumn(
        "_found", F.regexp_extract_all("_text", F.lit(CANDIDATE), F.lit(0))
    )
    found = found.filter(F.size("_found") > 0).withColumn("_gaps", F.split("_text", CANDIDATE, -1))
    each = F.transform(
        "_found",
        lambda c, i: F.struct(
            i.cast("long").alias("number"),
            c.alias("candidate"),
            F.right(F.get("_gaps", i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get("_gaps", i + 1), F.lit(CONTEXT)).alias("after"),
        ),
    )
    return found.select(*names, F.inline(each))


def add_features(candidates: DataFrame) -> DataFrame:
    """Dense features of ``candidate``, ``before`` and ``after``."""
    text, before = F.coalesce("candidate", F.lit("")), F.coalesce("before", F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))

    def share_left(pattern: str, of: Column = text) -> Column:
        return F.length(F.regexp_replace(of, pattern, "")) / length

    words = "|".join(sorted(DICTIONARY.split(), key=lambda w: (-len(w), w)))
    values = {
        "length": F.log2(length.cast("double")),
        "changes": F.length(F.regexp_replace(text, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")) / length,
        "digits": share_left("[^0-9]"),
        "capitals": share_left("[^A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / length,
        "hex": text.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "words": 1 - share_left(words, F.lower(text)),
        "path": (text.rlike("[/.].*[/.]") | before.rlike(r"[/\\@]$")).cast("double"),
        "quoted": before.rlike("[\"'`]$").cast("double"),
        "named": before.rlike(SECRET_WORDS + r"\s*[\"'`]?$").cast("double"),
        "other": before.rlike(OTHER_WORDS).cast("double"),
        "repeated": text.rlike(r"(.)\1{4}").cast("double"),
        "signs": share_left(r"[\p{L}\p{N}\s]"),
        "code": text.rlike(r"^[$&*]?[A-Za-z_][A-Za-z0-9_]*([.]|::|->)?[A-Za-z0-9_.]*[(\[]|^[A-Za-z_]+([.][A-Za-z_]+)+$|^[$%{]").cast("double"),
        "filler": text.rlike(r"(?i)^[<\[({$%*]|your|example|change.?me|placeholder|redacted|x{3}|\*{3}|[.]{3}|dummy|^n/?a$").cast("double"),
        "lower": text.rlike(r"^[\p{Ll}_ -]+$|^\p{Lu}\p{Ll}+$").cast("double"),
        "address": before.rlike(r"://[^\s/@]{0,40}:$").cast("double"),
        "block": text.startswith("-----BEGIN").cast("double"),
    }
    return candidates.withColumns({f"_{n}": values[n].cast("double") for n in FEATURES})


def train_judge(findings: DataFrame, label_col: str = "is_secret") -> PipelineModel:
    """Fit the forest on labelled findings.

    ``findings`` has ``candidate``, ``before``, ``after`` and a 0 or 1 in
    ``label_col``. Of more than 20,000 a random sample is used.
    """
    known = findings.filter(F.col(label_col).isin(0, 1)).withColumn(label_col, F.col(label_col).cast("double"))
    drawn = known.sample(min(1.0, TRAINING_ROWS / max(1, known.count())), seed=7)
    rows = stage(add_features(drawn), "labelled-findings")
    vector = VectorAssembler(inputCols=[f"_{n}" for n in FEATURES], outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol=label_col, numTrees=TREES, maxDepth=8, seed=7)
    return Pipeline(stages=[vector, forest]).fit(rows)


def find_secrets(docs: DataFrame, findings: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every candidate string of the texts with ``score``, the forest's vote
    that it is a secret, and ``is_secret`` (from one half).

    Runs in Spark's own functions from the scan to the score. ``findings``
    trains the forest, see ``train_judge``. Columns named like an added one
    are replaced.
    """
    docs = without(docs, "score", "is_secret", "number", "candidate", "before", "after")
    candidates = find_candidates(docs, text_col, keep)
    judged = train_judge(findings).transform(add_features(candidates))
    score = vector_to_array("probability")[1]
    return judged.select(*candidates.columns, score.alias("score"), (score >= 0.5).alias("is_secret"))
