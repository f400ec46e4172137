"""Find texts that occur more than once, byte for byte.

Texts are grouped by a 128-bit hash, and rows then move about without their texts.
That a hash stands for one text only is checked by comparing bytes; hashes shared by
different texts are told apart by the texts themselves.  Everything runs as DataFrame
functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.tables import stored

HASH_BYTES = 16
COMMON_SHARE = 1000  # groups with more than one row in so many; there are fewer of them than this


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)  # then lower() changes nothing else, and is faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def mark_copies(docs: DataFrame, text: Column, keep_largest: bool = False, hash_bytes: int = HASH_BYTES) -> DataFrame:
    """For every row of ``docs``, whether it is the one to keep among the rows of equal ``text``.

    Returns doc_id, keep_id (the smallest doc_id of the group, or the largest with
    ``keep_largest``), group_size, kept and text_sha256.  Null counts as the empty
    text.  Each group keeps exactly one row, also where rows share an id; a null id
    is kept only if the group has no other.  Other columns of ``docs`` play no part.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    short = F.substring(digest, 1, hash_bytes)

    texts = docs.select(short.alias("hash"), text.alias("text")).distinct()
    shared = stored(texts.groupBy("hash").agg(F.count("*").alias("texts")).filter("texts > 1"), "hash-collisions")
    rows = docs.select("doc_id", digest.alias("digest"), short.alias("hash"), text.alias("text"))
    if shared.head(1):
        rows = rows.join(shared, "hash", "left").withColumn("own", F.when(F.col("texts") > 1, F.col("text")).otherwise(""))
    else:
        rows = rows.withColumn("own", F.lit(""))
    rows = stored(rows.select("doc_id", "digest", "hash", "own", F.monotonically_increasing_id().alias("row")), "text-hashes")

    best, best_by = (F.max, F.max_by) if keep_largest else (F.min, F.min_by)
    groups = stored(
        rows.groupBy("hash", "own").agg(
            F.count("*").alias("group_size"),
            best("doc_id").alias("keep_id"),
            F.coalesce(best_by("row", "doc_id"), F.min("row")).alias("keep_row"),
        ),
        "text-groups",
    )
    # Rows of very common texts meet their group without a shuffle, so no task gets them all.
    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    is_common = F.col("group_size") * COMMON_SHARE > total
    common = rows.join(F.broadcast(groups.filter(is_common)), ["hash", "own"])
    others = rows.join(F.broadcast(groups.filter(is_common).select("hash", "own")), ["hash", "own"], "left_anti")
    return common.unionByName(others.join(groups.filter(~is_common), ["hash", "own"])).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents)
WINDOW same AS (PARTITION BY text)"""
