"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), with built-in operations only.

A *spot signature* is a common word together with the chain of content words that follows it. Common
words abound in prose and are rare in menus and advertisements, so the set of signatures describes a
page's real content. Sets are compared by Jaccard similarity, which cannot exceed the ratio of their
sizes. So they are partitioned by size, and only sets of the same or of neighbouring partitions meet.

Texts are read whole, and a null or empty one has the empty set. Every row is reported, also one with a
null or repeated id, and equal texts always share a class. Other columns are left out, and an empty
table stays empty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm.columns import bind_once
from candleworks.llm.components import connected_components
from candleworks.scratch import materialize

# Articles, and the commonest prepositions, conjunctions and forms of "to be": English, German, French, Spanish.
COMMON_WORDS = (
    *("a", "an", "the", "of", "to", "in", "and", "that", "is", "are", "was", "be"),
    *(
        "der",
        "die",
        "das",
        "den",
        "dem",
        "ein",
        "eine",
        "von",
        "zu",
        "mit",
        "und",
        "ist",
    ),
    *("le", "la", "les", "un", "une", "de", "des", "du", "en", "et", "que", "est"),
    *("el", "los", "las", "una", "del", "por", "con", "y", "es"),
)
# Keeps rounding from pushing a pair that is exactly at a threshold out of the candidates.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """After each of the ``anchors``, every ``spot_distance``-th other word joins the chain, up to ``chain_length``."""

    anchors: tuple[str, ...] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1

    def signatures(self, text: Column) -> Column:
        """The sorted set of a text's 64-bit signature hashes. Case and punctuation are ignored.

        The end of the text may cut a chain short. In a text without any anchor, every word serves as
        one. A text without words, null included, has the empty set.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\pL\pM\pN]++"), 0
        )
        return F.sort_array(F.array_distinct(bind_once(words, self._chains)))

    def near_duplicates(
        self, documents: DataFrame, threshold: float = 0.8
    ) -> DataFrame:
        """For every row, ``doc_id`` and ``class_id``: the least id reached by similarities of ``threshold`` or more.

        No link is missed. Equal sets are collapsed first, so texts without words form one class. The
        other sets meet only if they lie in neighbouring partitions and share one of their rarest
        signatures. Each is first compared with just the most typical set of such a bucket, which unites
        a crowd of near copies in linear work. Only sets that are still in different classes, and could
        still overlap enough, are then compared in pairs.
        """
        signed = documents.select(
            "doc_id", self.signatures(F.col("text")).alias("signatures")
        )
        signed = materialize(signed.withColumn("node", F.xxhash64("signatures")))
        sets = materialize(signed.select("node", "signatures").distinct())
        postings = materialize(_prefix_postings(sets, threshold))
        sets = materialize(sets.join(postings.select("node").distinct(), "node"))

        typical = F.max_by("node", F.struct(F.col("reach") / F.col("size"), "node"))
        leaders = materialize(postings.groupBy("bucket").agg(typical.alias("a")))
        led = postings.join(leaders, "bucket").select("a", F.col("node").alias("b"))
        crowds = connected_components(_filter_similar_pairs(led, sets, threshold))
        links = _filter_similar_pairs(
            _find_candidate_pairs(_with_root(postings, crowds), threshold),
            sets,
            threshold,
        )
        roots = connected_components(links.unionByName(crowds.toDF("a", "b")))

        members = materialize(_with_root(signed.select("doc_id", "node"), roots))
        classes = materialize(
            members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
        )
        return members.join(classes, "root").select("doc_id", "class_id")

    def _chains(self, words: Column) -> Column:
        steps = [
            self.spot_distance * link - 1 for link in range(1, self.chain_length + 1)
        ]

        def signature(anchor: Column, others: Column, following: Column) -> Column:
            return F.xxhash64(
                anchor, *(F.get(others, following + step) for step in steps)
            )

        def from_spots(spots: Column) -> Column:
            # Before the anchor at position p with n anchors ahead of it stand p - n content words.
            anchored = bind_once(
                F.filter(words, lambda word: ~word.isin(*self.anchors)),
                lambda content: F.transform(
                    spots, lambda at, ahead: signature(words[at], content, at - ahead)
                ),
            )
            unanchored = F.transform(
                words, lambda word, at: signature(word, words, at + 1)
            )
            return F.when(F.size(spots) > 0, anchored).otherwise(unanchored)

        positions = F.transform(
            words, lambda word, at: F.when(word.isin(*self.anchors), at)
        )
        return bind_once(F.filter(positions, lambda at: at.isNotNull()), from_spots)


def size_partition(size: Column, threshold: float) -> Column:
    """The partition for sets of a size. Sets that reach the threshold are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return F.floor(
        F.log(F.greatest(size, F.lit(1))) / (_TOLERANCE - math.log(threshold))
    )


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """The Jaccard similarity of two sets, or 0 without comparing them if their sizes keep it below the threshold.

    Two empty sets are equal, and have the similarity 1.
    """
    sizes = F.size(left), F.size(right)
    neighbours = (
        F.abs(size_partition(sizes[0], threshold) - size_partition(sizes[1], threshold))
        <= 1
    )
    similarity = bind_once(
        F.size(F.array_intersect(left, right)),
        lambda shared: shared / (sizes[0] + sizes[1] - shared),
    )
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(
            neighbours & (F.least(*sizes) / F.greatest(*sizes) >= threshold), similarity
        )
        .otherwise(0.0)
    )


def format_signatures(signatures: Column) -> Column:
    """A set of signatures as hexadecimal numbers separated by spaces."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def _prefix_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set under its rarest shared signatures, enough of them for a similar set to have one, in two partitions.

    A posting's ``reach`` is how many signatures the set can share with one that has none of its rarer ones.
    """
    entries = sets.select(
        "node",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    shared = materialize(
        entries.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1")
    )
    commonest_first = Window.partitionBy("node").orderBy(F.desc("sets"), "signature")
    buckets = F.array(
        *(
            F.xxhash64("signature", size_partition(F.col("size"), threshold) + step)
            for step in (0, 1)
        )
    )
    return (
        entries.join(shared, "signature")
        .withColumn("reach", F.row_number().over(commonest_first))
        .where(F.col("reach") / F.col("size") >= threshold)
        .select("node", "size", "reach", F.explode(buckets).alias("bucket"))
    )


def _find_candidate_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Promising pairs that share a bucket but no ``root``. The bucket's largest class is never paired with itself."""
    postings = materialize(postings)
    sizes = postings.groupBy("bucket", "root").count()
    largest = materialize(
        sizes.groupBy("bucket").agg(F.max_by("root", "count").alias("largest"))
    )
    outsiders = postings.join(largest, "bucket").where("root != largest")
    outsiders = materialize(
        outsiders.select(
            "bucket", F.struct("node", "root", "size", "reach").alias("own")
        )
    )
    overlap = F.least("reach", "own.reach")
    promising = overlap / (F.col("size") + F.col("own.size") - overlap) >= threshold
    pairs = outsiders.join(postings, "bucket").where(
        (F.col("root") != F.col("own.root")) & promising
    )
    return pairs.select(F.col("own.node").alias("a"), F.col("node").alias("b"))


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = (
        pairs.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    compared = pairs.join(sets.toDF("a", "left"), "a").join(
        sets.toDF("b", "right"), "b"
    )
    return compared.where(
        pruned_jaccard(F.col("left"), F.col("right"), threshold) >= threshold
    ).select("a", "b")


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
