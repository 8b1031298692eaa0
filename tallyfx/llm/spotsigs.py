"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), implemented with built-in Spark functions only.

A spot signature is a common word, the *anchor*, plus a chain of the content words that follow it. Anchors are frequent
in prose and rare in menus and banners, so the signature set captures a page's main content, not its boilerplate.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.llm.corpus import unwrap_rows, sanitize_text, wrap_rows
from tallyfx.operators.skew import salted_join
from tallyfx.sinks.folders import ScratchFolder, materialize

# Articles, demonstratives and auxiliary verbs of English, German, French and Spanish.
ANTECEDENTS = tuple(
    """a an the this that there is are was were be been has have had do does did can could will would said
    der die das den dem des ein eine ist sind war hat wird
    le la les un une du est sont
    el los las una del es son""".split()
)
# Prepositions, conjunctions and pronouns of the same languages. Chains skip these as well as the anchors.
STOPWORDS = tuple(
    """of to in on at by for from with as and or but not it he she they we you i
    und zu von mit auf im für nicht sich
    de et en dans pour avec sur que qui ne pas il
    y por para con se su al lo no""".split()
)

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Prose has about one spot per ten words. A text with more words per spot than this limit is mostly not prose.
_MAX_WORDS_PER_SPOT = 30
# Shorter gaps between spots are just a sentence or a menu, so they are ignored even in short texts.
_MIN_GAP_WORDS = 20


@dataclass(frozen=True)
class SpotSigs:
    """Near-duplicate detector based on spot signatures.

    Each chain has ``chain_length`` content words, ``spot_distance`` apart. Two signature sets match if their Jaccard
    similarity is at least ``threshold``.
    """

    chain_length: int = 2
    spot_distance: int = 1
    threshold: float = 0.8
    anchors: tuple[str, ...] = ANTECEDENTS
    fillers: tuple[str, ...] = STOPWORDS
    max_frame_share: float = 1 / 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or min(self.chain_length, self.spot_distance) < 1:
            raise ValueError(
                "the threshold must lie between 0 and 1, and chains need a positive length and distance"
            )

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures of a non-null text. The result is never empty.

        If spots are too sparse to represent the text (lists, tables, other languages), a chain is also generated for
        every word. Spots are sparse if there are too few for the text length, or if a long gap without a spot covers
        more than ``max_frame_share`` of the words. A text without words gets one signature, the hash of the full text.
        """

        def build_signatures(words: Column) -> Column:
            shingles = F.transform(
                words, lambda word, position: self._chain(word, words, position + 1)
            )

            def add_shingles_if_sparse(spots: Column) -> Column:
                chains = spots["chain"]
                return F.when(
                    self._are_sparse(spots, F.size(words)), F.concat(chains, shingles)
                ).otherwise(chains)

            return F.when(
                F.size(words) > 0, _let(self._spots(words), add_shingles_if_sparse)
            ).otherwise(F.array(F.xxhash64(text)))

        return F.sort_array(
            F.array_distinct(
                _let(
                    F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0),
                    build_signatures,
                )
            )
        )

    def partition(self, signatures: Column) -> Column:
        """Return the size bucket of a signature set. Matching sets fall in the same or adjacent buckets."""
        return F.floor(F.log(F.size(signatures)) / (1e-9 - math.log(self.threshold)))

    def matches(self, left: Column, right: Column) -> Column:
        """Return whether two sets meet the threshold, skipping the intersection if buckets or sizes rule it out."""
        sizes = F.size(left), F.size(right)
        is_adjacent = F.abs(self.partition(left) - self.partition(right)) <= 1
        overlap = F.size(F.array_intersect(left, right))
        may_match = is_adjacent & self._suffices(F.least(*sizes), *sizes)
        return F.when(may_match, self._suffices(overlap, *sizes)).otherwise(False)

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``signatures``, ``fingerprint`` (hex-encoded signatures) and ``partition`` columns.

        The values depend only on the text, not on the document id. Null text is treated as empty.
        """
        signatures = F.col("signatures")
        wrapped_df = wrap_rows(docs, signatures=self.signatures(sanitize_text()))
        return unwrap_rows(
            wrapped_df,
            signatures=signatures,
            fingerprint=signatures_to_hex(signatures),
            partition=self.partition(signatures),
        )

    def match_all(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Run an exact similarity self-join on a corpus and return ``(members, edges)``.

        Documents with identical signature sets form a class. ``members`` has one row (``doc_id``, ``class_id``) per
        input row, including null ids and duplicates. ``edges`` has one row (``class_id``, ``other_class_id``,
        ``likeness``) per pair of matching classes.
        """
        with ScratchFolder(docs.sparkSession) as scratch:
            doc_signatures = self.fingerprint(docs).select(
                "doc_id", F.md5("fingerprint").alias("class_id"), "signatures"
            )
            doc_signatures = scratch.save(doc_signatures)
            classes = scratch.save(
                doc_signatures.drop("doc_id").dropDuplicates(["class_id"])
            )
            other_classes = classes.toDF("other_class_id", "others")
            pairs = (
                self._candidates(classes, scratch)
                .join(classes, "class_id")
                .join(other_classes, "other_class_id")
            )
            signature_cols = F.col("signatures"), F.col("others")
            edges = pairs.filter(self.matches(*signature_cols))
            edges = edges.select(
                "class_id",
                "other_class_id",
                likeness(*signature_cols).alias("likeness"),
            )
            return materialize(doc_signatures.drop("signatures")), materialize(edges)

    def _candidates(self, classes: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Generate candidate pairs by probing an inverted index in each set's size bucket and the next smaller one.

        Signatures are ordered rarest first. Prefix filtering prunes each posting list to the sets that could still
        match if this were their first shared signature. Frequent signatures, which sort late in every set, therefore
        generate no candidates.
        """
        signatures = F.col("signatures")
        size = F.col("size")
        postings = classes.select("class_id", F.explode(signatures).alias("signature"))
        with_counts = salted_join(
            postings, postings.groupBy("signature").count(), ["signature"], ["class_id"]
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))
        ranked = with_counts.groupBy("class_id").agg(rarest_first.alias("signatures"))
        entries = ranked.select(
            "class_id",
            F.size(signatures).alias("size"),
            self.partition(signatures).alias("partition"),
            F.posexplode(signatures),
        )
        remaining = size - F.col("pos")
        entries = entries.filter(
            (F.col("col.count") > 1) & self._suffices(remaining, size, remaining)
        )
        entries = scratch.save(
            entries.select(
                "col.signature", "partition", "class_id", size, remaining.alias("left")
            )
        )

        probes = entries.withColumn(
            "partition", F.explode(F.array("partition", F.col("partition") - 1))
        )
        index_df = entries.filter(self._suffices(F.col("left"), size, size))
        index_df = index_df.withColumnsRenamed(
            {name: f"other_{name}" for name in ("class_id", "size", "left")}
        )
        pairs = salted_join(probes, index_df, ["signature", "partition"], ["class_id"])
        is_longer = F.struct("size", "class_id") > F.struct(
            "other_size", "other_class_id"
        )
        may_match = self._suffices(
            F.least("left", "other_left"), size, F.col("other_size")
        )
        return (
            pairs.filter(is_longer & may_match)
            .select("class_id", "other_class_id")
            .distinct()
        )

    def _are_sparse(self, spots: Column, word_count: Column) -> Column:
        starts = F.array_prepend(spots["position"], -1)
        ends = F.array_append(spots["position"], word_count)
        max_gap = F.array_max(
            F.zip_with(starts, ends, lambda start, end: end - start - 1)
        )
        too_few_spots = (
            F.size(F.array_distinct(spots["chain"])) < word_count / _MAX_WORDS_PER_SPOT
        )
        return too_few_spots | (
            (max_gap >= _MIN_GAP_WORDS) & (max_gap > word_count * self.max_frame_share)
        )

    def _spots(self, words: Column) -> Column:
        stopwords = [*self.anchors, *self.fillers]
        stopword_positions = F.array_compact(
            F.transform(
                words, lambda word, position: F.when(word.isin(stopwords), position)
            )
        )

        def build_spots(content_words: Column) -> Column:
            def build_spot(position: Column, stopwords_before: Column) -> Column:
                word = F.get(words, position)
                start_index = position - stopwords_before
                is_spot = word.isin(*self.anchors) & (
                    start_index < F.size(content_words)
                )
                chain = self._chain(word, content_words, start_index)
                return F.when(
                    is_spot, F.struct(position.alias("position"), chain.alias("chain"))
                )

            return F.array_compact(F.transform(stopword_positions, build_spot))

        return _let(F.filter(words, lambda word: ~word.isin(stopwords)), build_spots)

    def _chain(self, anchor: Column, words: Column, start_index: Column) -> Column:
        """Hash the anchor with its word chain, which is truncated at the end of the text."""
        offsets = range(
            self.spot_distance - 1,
            self.chain_length * self.spot_distance,
            self.spot_distance,
        )
        return F.xxhash64(
            anchor, *(F.get(words, start_index + offset) for offset in offsets)
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        union_size = size.cast("long") + other_size - overlap
        return (
            overlap.cast("long") * threshold.denominator
            >= union_size * threshold.numerator
        )


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, from 0 to 1."""
    return _let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (F.size(left) + F.size(right) - overlap),
    )


def signatures_to_hex(signatures: Column) -> Column:
    """Format a signature set as space-separated hexadecimal numbers."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Inlined in a lambda, it would run once per element."""
    return F.transform(F.array(value), func)[0]
