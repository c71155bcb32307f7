"""Secret scan: candidate strings, sorted into secrets and false positives by a random forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.session import new_work_dir

# At least 16 characters of a key's alphabet; "=" only as padding at the end.
CANDIDATE = r"[A-Za-z0-9+/_\-]{14,}+==(?![A-Za-z0-9+/_=\-])|[A-Za-z0-9+/_\-]{15,}+=(?![A-Za-z0-9+/_=\-])|[A-Za-z0-9+/_\-]{16,}"
# Characters of other words that count as a candidate's neighbours, so that long lines without spaces are not copied to each.
NEIGHBOUR_CHARS = 200
DICTIONARY_WORDS = 2000
# The words of joined names such as getUserName or HTTPServer.
NAME_PARTS = r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+"
# Labelled findings that a forest is trained on, chosen by a hash.
TRAINING_ROWS = 50_000

# Words beside a candidate that speak for a secret, and those that speak for something else.
SECRET_WORDS = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
OTHER_WORDS = r"(?i)commit|sha\d*|md5|digest|checksum|hash|uuid|etag|revision|example|sample|dummy|test|invalid"
TEST_PATHS = r"(?i)(^|[/._\-])(tests?|specs?|fixtures?|mocks?|examples?|samples?|docs?)([/._\-]|$)"


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: id, ``path``, ``word_no``, ``value`` and its neighbours.

    A candidate is a run of at least 16 characters of a key's alphabet; a word of the text can hold
    several. ``before`` has the three words before its word and what stands before
    it in its own word, back to the start of the run before; ``after`` has the word after its word.
    Null texts have none; null paths count as empty.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[path_col].cast("string"), F.lit("")).alias("path"), F.split(docs[text_col], r"\s+").alias("words"))
    hit = lambda w: (F.length(w) >= 16) & w.rlike(CANDIDATE)
    lead = lambda i: F.concat_ws(" ", F.slice("words", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))))
    after = lambda i: F.coalesce(F.try_element_at("words", i + 2), F.lit(""))
    near = lambda w, i: F.struct(
        i.alias("word_no"), w.alias("word"),
        F.right(lead(i), F.lit(NEIGHBOUR_CHARS)).alias("lead"), F.left(after(i), F.lit(NEIGHBOUR_CHARS)).alias("after"),
    )
    found = F.filter(F.transform("words", lambda w, i: F.when(hit(w), near(w, i))), lambda n: n.isNotNull())
    rows = rows.select("id", "path", F.explode(found).alias("found")).select("id", "path", "found.*")
    rows = rows.withColumns({"run": F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)), "gap": F.split("word", CANDIDATE, -1)})
    rows = rows.withColumn("last", F.concat(F.array(F.lit("")), "run"))
    runs = F.filter(F.arrays_zip("run", "gap", "last"), lambda r: r["run"].isNotNull())
    rows = rows.select("id", "path", "word_no", "lead", "after", F.explode(runs).alias("own"))
    lead = F.when(F.col("word_no") > 0, F.col("lead"))
    return rows.select("id", "path", "word_no", F.col("own.run").alias("value"), F.concat_ws(" ", lead, F.concat("own.last", "own.gap")).alias("before"), "after")


def dictionary(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four letters or more over all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(docs[text_col]), F.lit(r"\b([a-z]{4,12})\b"), F.lit(1))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def with_features(found: DataFrame, known: list[str]) -> DataFrame:
    """Add the forest's inputs to candidates with value, path, before and after."""
    value = F.col("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    length = F.length(value).cast("double")
    parts = F.transform(F.regexp_extract_all(value, F.lit(NAME_PARTS), F.lit(0)), F.lower)
    covered = F.aggregate(F.filter(parts, lambda r: F.array_contains(F.lit(known or [""]), r)), F.lit(0), lambda n, r: n + F.length(r))
    flag = lambda text, pattern: text.rlike(pattern).cast("double")
    inputs: dict[str, Column] = {
        "length": length,
        "letter_digit_changes": (count(r"(?<=[A-Za-z])[0-9]") + count(r"(?<=[0-9])[A-Za-z]")) / length,
        "case_changes": (count(r"(?<=[a-z])[A-Z]") + count(r"(?<=[A-Z])[a-z]")) / length,
        "vowel_changes": count(r"(?i)(?<=[bcdfghjklmnpqrstvwxyz])[aeiou]") / length,
        "digits": count("[0-9]") / length,
        "hex": count("[0-9a-f]") / length,
        "different": F.size(F.array_distinct(F.split(value, ""))) / length,
        "dictionary": covered / length,
        "test_path": flag(F.col("path"), TEST_PATHS),
        "secret_word": flag(F.col("before"), SECRET_WORDS),
        "other_word": flag(F.concat_ws(" ", "before", "after"), OTHER_WORDS),
        "assigned": flag(F.col("before"), r"[=:]\s*[\"']?$"),
        "quoted": flag(F.col("before"), r"[\"']$"),
    }
    return found.withColumn("features_of", F.struct(*[c.alias(k) for k, c in inputs.items()]))


FEATURES = (
    "length", "letter_digit_changes", "case_changes", "vowel_changes", "digits", "hex", "different", "dictionary",
    "test_path", "secret_word", "other_word", "assigned", "quoted",
)


def _inputs(featured: DataFrame) -> DataFrame:
    return featured.select("*", *[F.col(f"features_of.{c}").alias(f"_{c}") for c in FEATURES]).drop("features_of")


def train(labelled: DataFrame, known: list[str], seed: int = 7) -> PipelineModel:
    """Fit on findings with a 0/1 ``label``, at most ``TRAINING_ROWS`` of them, chosen by a hash."""
    order = F.xxhash64("value", "before", "after", "path")
    sample = labelled.where("label is not null").orderBy(order, "value", "before", "after", "path", "label").limit(TRAINING_ROWS)
    gather = VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", probabilityCol="_probability", predictionCol="_prediction", rawPredictionCol="_raw", numTrees=40, maxDepth=8, seed=seed)
    model = Pipeline(stages=[gather, forest]).fit(_inputs(with_features(sample.withColumn("label", F.col("label").cast("double")), known)))
    # A fitted forest keeps its training session, with which later jobs can't always be sent to executors. A stored one doesn't.
    path = new_work_dir(labelled.sparkSession, "secret-forest")
    model.save(path)
    return PipelineModel.load(path)


def secret_findings(docs: DataFrame, model: PipelineModel, known: list[str], id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """All candidates of ``docs`` with ``score``, the share of the forest's votes, and ``is_secret``."""
    scored = model.transform(_inputs(with_features(candidates(docs, id_col, text_col, path_col), known)))
    votes = F.coalesce(F.get(vector_to_array("_probability"), F.lit(1)), F.lit(0.0))  # there is no class 1 if no label was
    return scored.select(F.col("id").alias(id_col), "path", "word_no", "value", votes.alias("score"), (votes >= 0.5).alias("is_secret"))
