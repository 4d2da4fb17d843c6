"""A toxicity classifier trained with counterfactual logit pairing to reduce identity term bias.

The model is a logistic regression on word and stem presence, plus text length. Abusive text often mentions a group,
so a naive model learns to treat the identity term itself as toxic. To counter this, each labeled sentence containing
an identity term is paired with counterfactuals that substitute another term from the same category, and the squared
logit difference of each pair is added to the loss.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    log,
    lower,
    regexp_replace,
    row_number,
    sort_array,
    split,
    substring_index,
    when,
)

from tablemill.functions.columns import as_column
from tablemill.functions.draws import DEFAULT_SEED, random_long
from tablemill.llm.logistic import SparseMatrix, fit_paired_logistic, sigmoid
from tablemill.llm.tasks import map_texts, unique_column_name
from tablemill.llm.texts import (
    ALPHANUMERIC,
    TextBlock,
    distinct_pairs,
    group_values_by_row,
    mix_hash64,
)
from tablemill.parallel import run_together
from tablemill.sources import files
from tablemill.sources.scratch import materialize, store
from tablemill.sources.versions import resolve_current_version, new_version

# Neutral, lowercase identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    ("black", "white", "asian", "african", "arab", "latino", "hispanic", "european"),
    (
        "mexican",
        "american",
        "chinese",
        "indian",
        "german",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_STEM_BYTES = (5, 7)
_CANDIDATES, _DROPOUT_COPIES = 100_000, 8
_MODEL_FILE = "toxicity.json"
# Matches UTF-8 encoded Latin-1 symbols (e.g. guillemets) and general punctuation (e.g. curly quotes and dashes).
_UNICODE_PUNCTUATION_PATTERN = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters.

    ``max_examples`` caps the number of labeled training rows; those with the smallest seeded hash are sampled.
    A word or stem is a candidate feature if it multiplies the odds of toxicity by at least ``min_lift``, with a G
    statistic of at least ``min_evidence``. The top ``nominations`` candidates by odds are shortlisted from each toxic
    example, and at most ``max_features`` of the shortlisted features are kept.

    ``fairness`` is the weight of the mean squared logit difference over all counterfactual pairs. ``dropout`` is the
    fraction of a toxic example's features to mask, so the model learns to flag a single abusive word. ``sparsity`` and
    ``smoothness`` are the L1 and L2 penalties, in units of one example's loss.
    """

    max_examples: int = 50_000
    min_lift: float = 4.0
    min_evidence: float = 10.83
    nominations: int = 16
    max_features: int = 4_096
    fairness: float = 1.0
    dropout: float = 0.5
    sparsity: float = 0.1
    smoothness: float = 0.02
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. ``weights`` holds one weight per sorted feature, then the log-length weight, then the bias."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(
                _build_design_matrix(
                    *_lookup_feature_indices(texts, self.features), len(self.features)
                ).dot(self.weights)
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new version of ``path``."""
        with new_version(spark, path) as version_dir:
            content = {
                "features": self.features.tolist(),
                "weights": self.weights.tolist(),
            }
            files.write_json(spark, f"{version_dir}/{_MODEL_FILE}", content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest saved version of the model."""
        content = files.read_json(
            spark, f"{resolve_current_version(spark, path)}/{_MODEL_FILE}"
        )
        return cls(
            np.array(content["features"], np.int64), np.array(content["weights"])
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a classifier on the full text of the documents labeled 0 or 1 in ``labels``.

    Feature extraction, counting, selection and counterfactual generation run in Spark. The weights are then fitted on
    the driver, using at most ``max_examples`` examples and ``max_features`` features.

    Rows with a null id or any other label are ignored. An id with both labels counts as toxic, and an id with several
    texts counts as one example. Null texts are treated as empty. With no examples, the model scores every text 0.25.
    """
    examples_df, num_examples, num_toxic = _prepare_examples(
        docs, labels, doc_id, text, label, settings
    )
    if num_toxic in (0, num_examples):
        return ToxicityModel(
            np.empty(0, np.int64),
            np.array([0, math.log((num_toxic + 1) / (num_examples - num_toxic + 3))]),
        )
    features = _select_features(examples_df, num_examples, num_toxic, settings)

    def to_feature_indices(hash_lists: pa.Array) -> pa.Array:
        hashes = hash_lists.flatten().to_numpy()
        rows = pc.list_parent_indices(hash_lists).to_numpy()
        positions = _find_feature_positions(hashes, features)
        return group_values_by_row(
            rows[positions],
            np.searchsorted(features, hashes[positions]).astype(np.int32),
            len(hash_lists),
        )

    feature_indices_udf = arrow_udf(to_feature_indices, "array<int>")
    indexed_df = examples_df.select(
        "id", "label", "length", feature_indices_udf("features").alias("columns")
    )
    merged_indices = sort_array(array_distinct(flatten(collect_set("columns"))))
    train_data = indexed_df.groupBy("id", "label").agg(
        F.max("length").alias("length"), merged_indices.alias("columns")
    )
    diffs_df = _compute_feature_diffs(
        generate_counterfactuals(examples_df, "text", settings.identity_terms), features
    )
    pairs = diffs_df.groupBy("gained", "lost").count()
    train_data, pairs = run_together(
        docs.sparkSession, train_data.toArrow, pairs.toArrow
    )
    return ToxicityModel(
        features, _fit_weights(train_data.sort_by("id"), pairs, len(features), settings)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity"
) -> DataFrame:
    """Add column ``out`` with each text's toxicity probability. Scores depend only on the text and need no shuffle.

    Null texts are scored as empty strings. All rows, including duplicates, and all columns are preserved, except that
    an existing ``out`` column is overwritten.
    """
    return docs.withColumn(out, map_texts(docs, text, model.scores, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, with all their columns."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, text, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def generate_counterfactuals(
    docs: DataFrame, text: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each lowercased ``sentence`` containing an identity term with every ``counterfactual`` swapping one term."""
    swaps = [
        (term, replacement)
        for terms in identity_terms
        for term in terms
        for replacement in terms
        if replacement != term
    ]
    swap_array = lit([f"{term} {replacement}" for term, replacement in swaps]).cast(
        "array<string>"
    )
    term_array = lit(sorted({term for term, _ in swaps})).cast("array<string>")
    sentences_df = docs.select(
        explode(split(lower(as_column(text)), r"[.!?\n]+")).alias("sentence")
    )
    mentions_df = sentences_df.withColumn(
        "term",
        explode(array_intersect(split("sentence", r"[^\p{L}\p{N}]+"), term_array)),
    )
    swap = explode(
        F.filter(
            swap_array, lambda entry: substring_index(entry, " ", 1) == col("term")
        )
    )
    term_pattern = concat(lit(r"(?<![\p{L}\p{N}])"), "term", lit(r"(?![\p{L}\p{N}])"))
    counterfactual = regexp_replace(
        "sentence", term_pattern, substring_index("swap", " ", -1)
    )
    return mentions_df.withColumn("swap", swap).select(
        "sentence", counterfactual.alias("counterfactual")
    )


def _prepare_examples(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str,
    text: str,
    label: str,
    settings: ToxicitySettings,
) -> tuple[DataFrame, int, int]:
    """Return the materialized sample features, row count and toxic count. Texts with no identity term become null."""
    labels_df = labels.select(
        as_column(doc_id).alias("id"), as_column(label).try_cast("int").alias("label")
    )
    valid_labels_df = labels_df.filter(col("id").isNotNull() & col("label").isin(0, 1))
    deduped_labels_df = valid_labels_df.groupBy("id").agg(F.max("label").alias("label"))
    sample_df = deduped_labels_df.orderBy(
        random_long("toxicity", settings.seed, "id"), "id"
    ).limit(settings.max_examples)
    texts_df = docs.select(
        as_column(doc_id).alias("id"), as_column(text).cast("string").alias("text")
    )
    labeled_df = texts_df.join(broadcast(sample_df), "id")

    terms = pa.array(
        [term for terms in settings.identity_terms for term in terms], pa.string()
    )
    identity_hashes = lit(_hash_words_and_stems(terms)[1].astype(np.int32))
    featurized_df = labeled_df.withColumn("x", _extract_features(labeled_df, "text"))
    identity_text = when(arrays_overlap("x.features", identity_hashes), col("text"))
    observation = Observation()
    examples_df = featurized_df.select(
        "id", "label", "x.*", identity_text.alias("text")
    )
    stored_df = store(
        examples_df.observe(
            observation,
            count("*").alias("all"),
            count_if(col("label") == 1).alias("toxic"),
        )
    )
    return stored_df, observation.get["all"], observation.get["toxic"]


def _select_features(
    examples_df: DataFrame,
    num_examples: int,
    num_toxic: int,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with the toxic label."""
    exploded_df = examples_df.select(
        "id", "label", explode("features").alias("feature")
    )
    counts_df = exploded_df.groupBy("feature").agg(
        F.sum("label").alias("toxic"), count("*").alias("all")
    )
    toxic_freq = col("toxic")
    total_freq = col("all")
    base_rate = num_toxic / num_examples
    contingency_cells = [
        (toxic_freq, total_freq * base_rate),
        (total_freq - toxic_freq, total_freq * (1 - base_rate)),
        (num_toxic - toxic_freq, (num_examples - total_freq) * base_rate),
        (
            num_examples - num_toxic - total_freq + toxic_freq,
            (num_examples - total_freq) * (1 - base_rate),
        ),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    odds = toxic_freq / (total_freq - toxic_freq + 0.25)
    meets_min_lift = toxic_freq * (1 - base_rate) >= settings.min_lift * base_rate * (
        total_freq - toxic_freq
    )
    high_lift_df = counts_df.filter(meets_min_lift).select(
        "feature", g_statistic.alias("evidence"), odds.alias("odds")
    )
    sort_keys = desc("evidence"), "feature"
    candidates_df = (
        high_lift_df.filter(col("evidence") >= settings.min_evidence)
        .orderBy(*sort_keys)
        .limit(_CANDIDATES)
    )

    # Without a per-example limit, the benign words of one heavily duplicated toxic text would displace abusive ones.
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("odds"), "feature"))
    toxic_candidates_df = exploded_df.filter("label = 1").join(
        broadcast(materialize(candidates_df)), "feature"
    )
    shortlist_df = toxic_candidates_df.withColumn("place", rank).filter(
        col("place") <= settings.nominations
    )
    selected_df = (
        shortlist_df.select("feature", "evidence")
        .distinct()
        .orderBy(*sort_keys)
        .limit(settings.max_features)
    )
    return np.sort(np.array([row.feature for row in selected_df.collect()], np.int64))


def _fit_weights(
    examples: pa.Table, pairs: pa.Table, num_features: int, settings: ToxicitySettings
) -> np.ndarray:
    """Fit the weights on ``examples`` and the counterfactual ``pairs``, counted by gained and lost features."""
    copies = np.where(examples["label"].to_numpy() == 1, _DROPOUT_COPIES, 1)
    augmented = examples.take(np.repeat(np.arange(len(examples)), copies))
    labels = augmented["label"].to_numpy()
    entries = _flatten_with_row_indices(augmented["columns"])
    keep_mask = (
        np.random.default_rng(settings.seed).random(entries.shape[1])
        >= settings.dropout * labels[entries[0]]
    )
    design_matrix = _build_design_matrix(
        *entries[:, keep_mask], augmented["length"].to_numpy(), num_features
    )

    gained = _flatten_with_row_indices(pairs["gained"])
    lost = _flatten_with_row_indices(pairs["lost"])
    counts = pairs["count"].to_numpy()
    signs = np.repeat([1.0, -1.0], [gained.shape[1], lost.shape[1]])
    differences = SparseMatrix(
        *np.hstack([gained, lost]), signs, (len(pairs), design_matrix.shape[1])
    )
    pair_weights = settings.fairness * len(examples) * counts / max(1, counts.sum())
    penalty_args = num_features, settings.sparsity, settings.smoothness
    return fit_paired_logistic(
        design_matrix,
        labels,
        np.repeat(1 / copies, copies),
        differences,
        pair_weights,
        *penalty_args,
    )


def _compute_feature_diffs(pairs_df: DataFrame, features: np.ndarray) -> DataFrame:
    """Return the feature indices that each counterfactual has ``gained`` and ``lost`` relative to its sentence."""

    def to_feature_indices(texts: pa.Array) -> pa.Array:
        rows, columns, _ = _lookup_feature_indices(texts, features)
        return group_values_by_row(rows, columns, len(texts))

    indexed_df = pairs_df.select(
        [
            map_texts(pairs_df, name, to_feature_indices, "array<bigint>").alias(name)
            for name in pairs_df.columns
        ]
    )
    gained = array_except("counterfactual", "sentence")
    lost = array_except("sentence", "counterfactual")
    return indexed_df.select(gained.alias("gained"), lost.alias("lost"))


def _extract_features(docs: DataFrame, text: str) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        rows, features, lengths = _hash_words_and_stems(texts)
        rows, features = distinct_pairs(rows, features)
        feature_lists = group_values_by_row(rows, features.astype(np.int32), len(texts))
        return pa.StructArray.from_arrays(
            [feature_lists, lengths], ["features", "length"]
        )

    return map_texts(
        docs, text, featurize, "struct<features: array<int>, length: bigint>"
    )


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and 31-bit hash of every word and stem, and the word count of each text."""
    block = TextBlock.of(pc.utf8_lower(texts))
    if b"\xc2" in block.content or b"\xe2" in block.content:
        block = TextBlock(
            _UNICODE_PUNCTUATION_PATTERN.sub(
                lambda match: b" " * len(match[0]), block.content
            ),
            block.offsets,
        )
    words = block.words(ALPHANUMERIC)
    rows, hashes = [words.rows], [words.hashes()]
    for stem_size in _STEM_BYTES:
        long_words = np.flatnonzero(words.lengths >= stem_size)
        rows.append(words.rows[long_words])
        hashes.append(mix_hash64(words.prefixes(stem_size)[long_words]))
    return (
        np.concatenate(rows),
        (np.concatenate(hashes) >> 33).view(np.int64),
        words.counts,
    )


def _lookup_feature_indices(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and feature indices of the ``features`` present in each text, and each text's word count."""
    rows, hashes, lengths = _hash_words_and_stems(texts)
    positions = _find_feature_positions(hashes, features)
    return (
        *distinct_pairs(rows[positions], np.searchsorted(features, hashes[positions])),
        lengths,
    )


def _find_feature_positions(values: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the positions of the values in ``features``. A low-bit prefilter rejects most others without a search."""
    prefilter = np.zeros(2**17, bool)
    prefilter[features & 2**17 - 1] = True
    positions = np.flatnonzero(prefilter[values & 2**17 - 1])
    return positions[np.isin(values[positions], features, kind="sort")]


def _flatten_with_row_indices(lists: pa.ChunkedArray) -> np.ndarray:
    combined = lists.combine_chunks()
    return np.array(
        [pc.list_parent_indices(combined).to_numpy(), combined.flatten().to_numpy()],
        np.int64,
    )


def _build_design_matrix(
    rows: np.ndarray, columns: np.ndarray, lengths: np.ndarray, num_features: int
) -> SparseMatrix:
    """Build one row per text: binary feature indicators, log length relative to a typical text, and an intercept."""
    text_indices = np.arange(len(lengths))
    return SparseMatrix(
        np.concatenate([rows, text_indices, text_indices]),
        np.concatenate(
            [columns, np.repeat([num_features, num_features + 1], len(text_indices))]
        ),
        np.concatenate(
            [np.ones(len(rows)), np.log1p(lengths / 256), np.ones(len(text_indices))]
        ),
        (len(text_indices), num_features + 2),
    )
