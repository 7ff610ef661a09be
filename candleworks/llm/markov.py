"""Telling random strings from ordinary identifiers by character Markov models, with built-in operations only.

Two first-order chains are trained, one on each class of labelled samples. The table of their log
likelihood ratios has a fixed size, and becomes a constant of the scoring expression.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.columns import bind_once, text_or_empty, sample_training_rows

MAX_SAMPLE_DOCUMENTS = 1_000

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_CLASS_BY_CHARACTER = {
    character: members for members in _CHARACTER_CLASSES for character in members
}
ALPHABET = "".join(_CHARACTER_CLASSES)
# A character's own counts outweigh those of its class once it has been seen this often.
_BACKOFF = 50.0
_MIN_CLASS_SHARE = 0.05

# Words that identifiers in program code are commonly made of.
_CODE_WORDS = """
    abstract access account action adapter address application array async attribute authentication backup
    buffer build button cache callback change check child class click client column command component
    config connection container content context controller convert count create current data database
    default delete device directory display document download element enable engine entry environment
    error event exception execute export factory field file filter find format from function generate get
    global graph group handler header helper http image implementation index initialize input instance
    interface item job json key layout length library link list listener load local lookup manager map
    max message method model module name network new next node notification number object offset option
    output package parameter parser path permission pointer process product project property provider
    public query queue read record reference remove render repository request resource response result
    return row schema search security server service session set settings size source start state status
    storage stream string sync system table target task template test text thread time transaction type
    update url user util validate value variable version view widget window with worker wrapper write
"""


@dataclass(frozen=True)
class RandomnessModel:
    """``log P(b | a, random) - log P(b | a, ordinary)`` for all pairs of the alphabet, row by row."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """The mean log likelihood ratio per step; above 0 means random. The token must stay within ``ALPHABET``.

        A token of fewer than two characters scores 0, and null scores null.
        """
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        codes = F.transform(
            F.split(token, ""),
            lambda character: F.instr(F.lit(ALPHABET), character) - 1,
        )

        def mean_ratio(codes: Column) -> Column:
            steps = F.transform(
                codes,
                lambda code, at: F.get(
                    table, F.get(codes, at - 1) * len(ALPHABET) + code
                ),
            )
            total = F.aggregate(
                steps,
                F.lit(0.0),
                lambda so_far, step: so_far + F.coalesce(step, F.lit(0.0)),
            )
            return total / F.greatest(F.size(codes) - 1, F.lit(1))

        return bind_once(codes, mean_ratio)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Learn from all rows of ``sample`` strings and boolean ``is_random`` labels.

    Rows with a null are skipped, as are steps from or to a character outside the alphabet. Repeated
    rows count each time. Without samples, every token scores 0.
    """
    pairs = F.regexp_extract_all("sample", F.lit(r"(?=([A-Za-z0-9+/_-]{2}))"), 1)
    steps = samples.where("is_random IS NOT NULL").select(
        "is_random", F.explode(pairs).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, pair, count in steps.groupBy("is_random", "pair").count().collect():
        counts[is_random][pair] = count
    chains = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(round(math.log(random / ordinary), 3) for random, ordinary in chains)
    )


def build_labelled_samples(
    documents: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Training samples for a corpus without hand-made labels, from at most ``max_documents`` of its documents.

    Ordinary samples are those documents' plain words and common code words, joined in the usual
    styles of identifiers, and decimal numbers. Random samples are hash digests in the usual
    encodings of keys.
    """
    chosen = sample_training_rows(documents.select("doc_id").distinct(), max_documents)
    drawn = (
        documents.join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(text_or_empty()).alias("text"))
    )
    plain = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<!\S)[a-z]{2,15}(?=[.,]?(?!\S))"), 0
    )
    phrases = F.array(
        F.array_join(F.array_distinct(plain), " "), F.lit(" ".join(_CODE_WORDS.split()))
    )
    seeded = drawn.select("doc_id", F.posexplode(phrases).alias("part", "words"))

    seed = F.xxhash64("doc_id", "part")
    words = F.col("words")
    styles = [
        F.replace(words, F.lit(" "), F.lit("_")),
        F.replace(words, F.lit(" "), F.lit("-")),
        F.replace(words, F.lit(" "), F.lit("/")),
        F.replace(words, F.lit(" ")),
        F.replace(F.initcap(words), F.lit(" ")),
        F.replace(F.upper(words), F.lit(" "), F.lit("_")),
    ]
    identifier = F.elt((F.pmod(seed, F.lit(len(styles))) + 1).cast("int"), *styles)
    numbers = F.concat_ws(
        "_", *(F.xxhash64(seed, F.lit(draw)).cast("string") for draw in range(3))
    )

    hexadecimal = F.sha2(seed.cast("string"), 512)
    base64 = F.base64(F.unhex(hexadecimal))
    letters_and_digits = F.regexp_replace(base64, r"[^A-Za-z0-9]", "")
    keys = [
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.lower(letters_and_digits),
        F.upper(letters_and_digits),
    ]

    labelled = [(identifier, False), (numbers, False), *((key, True) for key in keys)]
    rows = [
        F.struct(sample.alias("sample"), F.lit(label).alias("is_random"))
        for sample, label in labelled
    ]
    return seeded.select(F.inline(F.array(*rows)))


def _transition_probabilities(counts: Mapping[str, int]) -> list[float]:
    """``P(b | a)`` row by row, backed off to the steps between lower case, upper case, digits and signs."""
    from_character = Counter()
    from_class = Counter()
    between_classes = Counter()
    for (a, b), count in counts.items():
        from_character[a] += count
        from_class[_CLASS_BY_CHARACTER[a]] += count
        between_classes[_CLASS_BY_CHARACTER[a], _CLASS_BY_CHARACTER[b]] += count

    def probability(a: str, b: str) -> float:
        own = _CLASS_BY_CHARACTER[a]
        other = _CLASS_BY_CHARACTER[b]
        by_class = (between_classes[own, other] + 1) / (
            from_class[own] + len(_CHARACTER_CLASSES)
        )
        coarse = (
            (1 - _MIN_CLASS_SHARE * len(_CHARACTER_CLASSES)) * by_class
            + _MIN_CLASS_SHARE
        ) / len(other)
        backoff = max(_BACKOFF, from_character[a] / 10)
        return (counts[a + b] + backoff * coarse) / (from_character[a] + backoff)

    return [probability(a, b) for a in ALPHABET for b in ALPHABET]
