"""Hierarchical language identification: predict the language family, then the language within it.

Families are classified by one-vs-rest linear support vector machines (SVMs). Within the predicted family, one-vs-one
SVMs vote on the language, so each can focus on the few features that separate two closely related languages. Features
are hashed within-word character 1- to 3-grams of the whole text, weighted by the square root of relative frequency.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.llm.arrays import find_runs
from tallyfx.llm.corpus import unwrap_rows, sanitize_text, wrap_rows
from tallyfx.llm.tasks import map_batches, per_group, map_texts
from tallyfx.llm.words import casefold_code_points, in_categories, iter_text_chunks

UNDETERMINED = "und"

# Groups of closely related languages, by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
}

_FEATURE_BITS = 16
# A chunk has at most as many texts as bytes, so a text index and a feature index can be packed into 32 bits.
_CHUNK_BYTES = 2 ** (32 - _FEATURE_BITS)
# Limits the size of the broadcast model, at 256 KB of weights per classifier.
_MAX_CLASSIFIERS = 512
# Odd multipliers for hashing, the first three primes of xxHash32.
_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_MAX_EXCERPT_WORDS = 8
_MAX_EPOCHS, _TOLERANCE = 20, 0.05

_EXAMPLE_SCHEMA = pa.schema(
    {"lang": pa.string(), "features": pa.binary(), "values": pa.binary()}
)
_CLASSIFIER_SCHEMA = pa.schema({"machine": pa.int64(), "weights": pa.binary()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "family": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A picklable model: each family's languages and one weight row per classifier, in ``build_class_splits`` order."""

    families: dict[str, tuple[str, ...]]
    weights: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its text alone, adding or replacing ``lang_pred``, ``family`` and ``score``.

        The score ranges from 0 to 1 and increases with the smallest of the prediction's family and pairwise margins.
        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = map_texts(
            docs,
            lambda texts: broadcast_model.value._predict(texts),
            _PREDICTION_TYPE,
            _CHUNK_BYTES,
        )
        result_columns = {
            field.name: F.col("prediction")[field.name] for field in _PREDICTION_TYPE
        }
        return unwrap_rows(wrap_rows(docs, prediction=prediction), **result_columns)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.05) -> DataFrame:
        """Return the rows whose language is identified with a score of at least ``min_score``, unchanged.

        A model with no languages can't score texts, so it drops only those without letters.
        """
        if not self.families:
            return docs.filter(sanitize_text().rlike(r"\p{L}"))
        scored_df = self.identify(wrap_rows(docs, text=F.col("text")))
        return unwrap_rows(
            scored_df.filter(
                (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
            )
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        text_indices, features, values = _extract_features(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        families = np.full(len(texts), None, object)
        margins = np.zeros(len(texts))
        weight_rows = iter(self.weights)

        def score_next(subset: np.ndarray | slice) -> np.ndarray:
            return np.bincount(
                text_indices[subset],
                next(weight_rows)[features[subset]] * values[subset],
                len(texts),
            )

        is_multi_family = len(self.families) > 1
        family_margins = np.array(
            [score_next(slice(None)) for _ in self.families]
            if is_multi_family
            else [np.full(len(texts), np.inf)]
        )
        family_preds = np.where(
            np.bincount(text_indices, minlength=len(texts)) > 0,
            family_margins.argmax(axis=0),
            -1,
        )
        for index, (family, members) in enumerate(self.families.items()):
            rows = np.flatnonzero(family_preds == index)
            entries = np.flatnonzero(family_preds[text_indices] == index)
            pairwise_margins = np.full((len(rows), len(members), len(members)), np.inf)
            for first, second in combinations(range(len(members)), 2):
                pairwise_margins[:, first, second] = score_next(entries)[rows]
                pairwise_margins[:, second, first] = -pairwise_margins[:, first, second]
            # Pick the language with the most votes, breaking ties by the largest minimum margin.
            min_margins = pairwise_margins.min(axis=2)
            best = (
                (pairwise_margins > 0).sum(axis=2) + np.tanh(min_margins) / 2
            ).argmax(axis=1)
            languages[rows], families[rows] = np.array(members, object)[best], family
            margins[rows] = np.minimum(
                family_margins[index, rows], min_margins[np.arange(len(rows)), best]
            )
        columns = (
            pa.array(languages, pa.string()),
            pa.array(families, pa.string()),
            np.tanh(2 * margins.clip(0)),
        )
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def train_language_identifier(
    docs: DataFrame,
    sample_rows: int = 8000,
    penalty: float = 4.0,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using at most ``sample_rows`` distinct texts split evenly across languages.

    Rows with no language label or no letters are ignored. Sampling is based on a hash of the text, so the model is
    independent of row order and partitioning. Each SVM is fitted in a separate task, with ``penalty`` as the cost of a
    margin violation (the C parameter).
    """
    labelled_df = docs.filter(F.isnotnull("lang")).select(
        "lang", sanitize_text().alias("text")
    )
    labelled_df = labelled_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    )
    counts = dict(
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(_MAX_CLASSIFIERS + 1)
        .collect()
    )
    language_to_family = {
        language: family
        for family, codes in families.items()
        for language in codes.split()
    }
    family_members: dict[str, tuple[str, ...]] = {}
    for language in sorted(counts):
        family = language_to_family.get(language, language)
        family_members[family] = (*family_members.get(family, ()), language)
    class_splits = build_class_splits(family_members)
    if len(class_splits) > _MAX_CLASSIFIERS or len(counts) > min(
        _MAX_CLASSIFIERS, sample_rows
    ):
        raise ValueError(
            f"too many languages for {_MAX_CLASSIFIERS} machines and a sample of {sample_rows} rows"
        )
    weights = np.zeros((len(class_splits), 2**_FEATURE_BITS), np.float32)
    if class_splits:
        examples = map_batches(
            _sample_per_language(labelled_df, counts, sample_rows // len(counts)),
            _build_examples,
            _EXAMPLE_SCHEMA,
        )
        label_exprs = [
            F.when(
                F.col("lang").isin(*languages),
                F.struct(F.lit(svm_id).alias("machine"), F.lit(label).alias("sign")),
            )
            for svm_id, class_split in enumerate(class_splits)
            for languages, label in zip(class_split, (1, -1))
        ]
        training_df = examples.select(
            "features", "values", F.inline(F.array_compact(F.array(*label_exprs)))
        )
        training_df = training_df.repartitionById(len(class_splits), "machine")
        for svm_id, weight_bytes in per_group(
            training_df, ["machine"], partial(_fit_svm, penalty), _CLASSIFIER_SCHEMA
        ).collect():
            weights[svm_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageIdentifier(family_members, weights)


def build_class_splits(
    families: Mapping[str, tuple[str, ...]],
) -> list[tuple[tuple[str, ...], tuple[str, ...]]]:
    """Return each SVM's (positive, negative) languages: one-vs-rest across families, then one-vs-one within each."""
    languages = [language for members in families.values() for language in members]
    one_vs_rest = [
        (group, tuple(other for other in languages if other not in group))
        for group in families.values()
    ]
    one_vs_one = [
        ((first,), (second,))
        for members in families.values()
        for first, second in combinations(members, 2)
    ]
    return one_vs_rest + one_vs_one if len(families) > 1 else one_vs_one


def _sample_per_language(
    labelled_df: DataFrame, counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample each language's distinct texts with the lowest hashes. Only about twice the sample size is shuffled."""
    count = F.create_map(*(F.lit(part) for entry in counts.items() for part in entry))[
        F.col("lang")
    ]
    candidates_df = labelled_df.filter(
        F.col("draw") * count <= 2 * per_language + 20
    ).dropDuplicates(["lang", "draw"])
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked_df.filter(F.col("rank") <= per_language).select("lang", "text")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors in sorted COO format (text, feature, value). Texts without letters have no entries."""
    code_points, bounds = casefold_code_points(texts)
    is_letter = in_categories("L")[code_points]
    letters = code_points * is_letter
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(bounds)
    )[is_letter]
    hashes, keys = np.uint32(0), []
    for shift, prime in zip((0, -1, 1), _PRIMES):
        hashes = ((hashes ^ hashes >> 15) + np.roll(letters, shift)[is_letter]) * prime
        keys.append(text_indices | hashes >> (32 - _FEATURE_BITS))
    keys = np.sort(np.concatenate(keys))
    starts, counts = find_runs(keys)
    text_indices, features = np.divmod(keys[starts].astype(np.int64), 2**_FEATURE_BITS)
    return (
        text_indices,
        features,
        np.sqrt(counts / np.bincount(text_indices, counts)[text_indices]).astype(
            np.float32
        ),
    )


def _build_examples(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Build training examples from each full text and a short excerpt, so that short texts also get a margin."""
    for texts in (
        batch["text"],
        pa.array(map(_sample_excerpt, batch["text"].to_pylist()), pa.string()),
    ):
        all_features, all_values = [], []
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            text_indices, features, values = _extract_features(chunk)
            split_points = np.searchsorted(text_indices, np.arange(1, len(chunk)))
            all_features += (
                row.tobytes()
                for row in np.split(features.astype(np.uint16), split_points)
            )
            all_values += (row.tobytes() for row in np.split(values, split_points))
        yield pa.table(
            [batch["lang"], all_features, all_values], schema=_EXAMPLE_SCHEMA
        )


def _sample_excerpt(text: str) -> str:
    words = text.split()
    offset, length = divmod(xxhash.xxh3_64_intdigest(text.encode()), _MAX_EXCERPT_WORDS)
    return " ".join(words[offset % len(words) :][: length + 1])


def _fit_svm(penalty: float, examples: pa.Table) -> pa.Table:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008). Examples must have unit L2 norm."""
    rows = sorted(
        zip(*(examples[name].to_pylist() for name in ("features", "values", "sign")))
    )
    vectors = [
        (np.frombuffer(ids, np.uint16), np.frombuffer(values, np.float32), label)
        for ids, values, label in rows
        if ids
    ]
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(vectors)).tolist():
            features, values, label = vectors[index]
            margin_violation = 1 - label * float(weights.take(features) @ values)
            if (
                step := min(max(duals[index] + margin_violation, 0.0), penalty)
                - duals[index]
            ):
                duals[index] += step
                weights[features] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        [[examples["machine"][0].as_py()], [weights.tobytes()]],
        schema=_CLASSIFIER_SCHEMA,
    )
