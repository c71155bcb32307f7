"""Counts whose item ID is damaged, and the items they must mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions import columns as C
from linework.operators.stock import CAPITALS, SMALL_LETTERS, item_code
from linework.session import dealt, saved, sized_broadcast, tasks_for

CODE = r"\A[A-Z]{3}[0-9]{6}\z"
CODE_LENGTH = 9
MAX_EDITS = 3
# Texts left of a code when up to MAX_EDITS of its characters go.
PARTS = 130


def shortened(text: Column, deletions: int) -> Column:
    """All texts left of ``text`` when up to ``deletions`` of its characters go."""
    without_one = lambda t: F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
    found = F.array(text)
    for _ in range(deletions):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def nearest_codes(written: DataFrame, codes: DataFrame, max_edits: int = MAX_EDITS, tasks: int | None = None) -> DataFrame:
    """The code each ``written`` ID must mean, among the ``codes`` with the same ``text``.

    Both tables have distinct rows of ``text`` and ``written`` or ``code``. IDs with no code within
    ``max_edits`` edits, or with several nearest ones, have no row. Two texts so close always share a
    text that is left when as many characters are deleted from each, so only IDs and codes that
    share one are compared, however many items have the same description. They are dealt to ``tasks``.
    """
    lengths = F.length("written").between(CODE_LENGTH - max_edits, CODE_LENGTH + max_edits)
    left = written.where(lengths).select("text", "written", F.explode(shortened(F.col("written"), max_edits)).alias("part"))
    right = codes.join(sized_broadcast(written.select("text").distinct()), "text", "left_semi").select("text", "code", F.explode(shortened(F.col("code"), max_edits)).alias("part"))
    left, right = (dealt(side, tasks, "text", "part") for side in (left, right))
    near = left.join(right, ["text", "part"]).select("text", "written", "code").distinct()
    near = near.withColumn("edits", F.levenshtein("written", "code")).where(F.col("edits") <= max_edits)
    ranked = near.groupBy("text", "written", "edits").agg(F.min("code").alias("code"), F.count(F.lit(1)).alias("ties"))
    best = ranked.groupBy("text", "written").agg(F.min(F.struct("edits", "ties", "code")).alias("best"))
    return best.where("best.ties = 1").select("text", "written", "best.code", "best.edits")


def recovered_counts(damaged: DataFrame, typed: DataFrame) -> DataFrame:
    """Each valid count without a readable item ID, with the item whose code and description fit best.

    ``damaged`` and ``typed`` are parsed lines without and with such an ID. ``code`` and ``edits`` are null
    where no single item fits. The case of ASCII letters doesn't matter.
    """
    text = F.when(~C.is_blank("description"), F.translate("description", CAPITALS, SMALL_LETTERS)).alias("text")
    damaged = saved(damaged.select("line_seq", "file_id", F.col("item_id").alias("written_id"), "event_time", "qty", item_code("item_id").alias("written"), text), "damaged-ids")
    codes = typed.select(item_code("item_id").alias("code"), text).where(F.col("code").rlike(CODE) & F.col("text").isNotNull()).distinct()
    codes, written = saved(codes, "item-codes"), saved(damaged.where("text is not null").select("text", "written").distinct(), "written-ids")
    meant = nearest_codes(written, codes, tasks=tasks_for(damaged.sparkSession, PARTS * (codes.count() + written.count())))
    found = damaged.join(sized_broadcast(saved(meant, "recovered-ids")), ["text", "written"], "left")
    return found.select("line_seq", "file_id", "written_id", "event_time", "qty", "code", "edits")
