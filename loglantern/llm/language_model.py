"""Document scoring with a class-factored log-bilinear language model.

A full softmax over a web-scale vocabulary is too expensive, so a token's probability is factored
into P(class | preceding classes), from the neural model, and a smoothed P(token | class), from
exact counts. The most frequent words each get their own class, other frequent words are grouped by
suffix, and rare and unknown words share one class. As in the unigram baseline, the probabilities
of all training tokens plus one unknown token sum to 1 in every context.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice, repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    size,
    split,
    substring,
    xxhash64,
)

from loglantern.llm.log_bilinear import LogBilinearModel
from loglantern.llm.tasks import Rows, map_groups, map_rows, save, select_texts
from loglantern.llm.words import tokenize_on_whitespace

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = b""
_RARE_CLASS = 0
_SMOOTHING = 0.5
_MAX_COMMON_WORD_LENGTH = 64
_MAX_BUFFERED_COUNTS = 400_000
_SCORING_BATCH_SIZE = 64
_ROUND_GROWTH_FACTOR = 8
# `rare` holds the words missing from the broadcast vocabulary; `is_rare` is a bitmap of their positions.
_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, classes binary, log_counts double, rare array<binary>, "
    "is_rare binary"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model architecture and training hyperparameters.

    A word is *frequent*, and is assigned a class by rank or suffix, if it occurs at least three
    times and accounts for at least 1 / `vocabulary` of all tokens. Training runs for `epochs` passes
    over shards of about `shard_tokens` tokens and averages the parameters across shards.

    Up to `max_common_words` frequent words of at most 64 bytes are broadcast, and all other words
    are looked up with a join. This does not affect the results.
    """

    classes: int = 256
    vocabulary: int = 1_000_000
    context: int = 3
    dimensions: int = 32
    noise_samples: int = 32
    batch_size: int = 1024
    learning_rate: float = 0.01
    epochs: int = 1
    shard_tokens: int = 2_000_000
    max_common_words: int = 1_000_000


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score the full `text` of every row.

    Text is split on ASCII whitespace, only A-Z is lowercased, and an end-of-text token is appended.
    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    and two log10 probabilities of the text: `base_score` from a unigram model with add-half
    smoothing, and `score` from the full model.

    Null text is treated as empty, so it has only the end-of-text token. Rows where `held_out` is
    null are used for training. Duplicate rows are each counted and scored, regardless of id. With
    no training rows both scores are 0, and empty input produces empty output. Other columns are
    ignored.
    """
    texts = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    counts = map_rows(
        texts.filter("NOT held_out").select("text"),
        _count_tokens,
        "word binary, n bigint",
    )
    counts = save(counts.groupBy("word").agg(F.sum("n").alias("n")), "counts")
    num_tokens, vocab_size = (
        value or 0 for value in counts.agg(F.sum("n"), count("*")).first()
    )
    smoothed_total = num_tokens + _SMOOTHING * (vocab_size + 1)

    is_frequent = col("n") >= max(3, math.ceil(num_tokens / config.vocabulary))
    is_short = length("word") <= _MAX_COMMON_WORD_LENGTH
    is_common = (
        is_frequent & is_short & (col("n") >= num_tokens / config.max_common_words)
    )
    word_classes, prior = _assign_word_classes(
        counts.filter(is_frequent), smoothed_total, config.classes
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _build_vocabulary(word_classes.filter(is_common))
    )
    encode_fn = partial(_encode_documents, vocabulary=vocabulary)
    encoded = map_rows(texts, encode_fn, _ENCODED_SCHEMA).withColumn(
        "row", monotonically_increasing_id()
    )
    encoded = _join_word_classes(
        save(encoded, "encoded"), word_classes.filter(~is_common)
    )

    model = LogBilinearModel(prior, config.context, config.dimensions)
    parameters = _train(encoded.filter("NOT held_out"), model, num_tokens, config)
    scored = map_rows(
        encoded.select(
            "row", "doc_id", "held_out", "log_counts", size("rare"), "classes"
        ),
        partial(_score_partition, model=model, parameters=parameters),
        "row bigint, doc_id bigint, held_out boolean, log_counts double, n_rare bigint, "
        "n_tokens bigint, gain double",
    )
    rare_word_stats = (
        encoded.select("row", explode("rare").alias("word"))
        .join(counts.filter(~is_common), "word")
        .groupBy("row")
        .agg(
            count("*").alias("known"),
            F.sum(log10(col("n") / _SMOOTHING + 1)).alias("lift"),
        )
    )
    # Score every token as unknown, then add a count-based correction for known tokens.
    # `gain` adjusts this baseline for context and can be negative.
    base_score = (
        col("n_tokens") * math.log10(_SMOOTHING / smoothed_total)
        + col("log_counts")
        + col("lift")
    )
    return (
        scored.join(rare_word_stats, "row", "left")
        .fillna(0, ["known", "lift"])
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_tokens") - col("n_rare") + col("known")).alias("n_known"),
            lit(num_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )
    )


def _tokenize(text: bytes) -> list[bytes]:
    words = tokenize_on_whitespace(text)
    words.append(_END_TOKEN)
    return words


def _count_tokens(rows: Rows) -> Rows:
    counts: Counter = Counter()
    for (text,) in rows:
        counts.update(_tokenize(text))
        if len(counts) >= _MAX_BUFFERED_COUNTS:
            yield from counts.items()
            counts.clear()
    yield from counts.items()


def _assign_word_classes(
    frequent: DataFrame, smoothed_total: float, num_classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the frequent words with their `word_class`, and the prior probability of each class."""
    smoothed_count = F.sum(col("n") + _SMOOTHING).alias("total")

    def get_top_keys(rows: DataFrame, key: Column, limit: int) -> list[bytes]:
        totals = rows.groupBy(key.alias("key")).agg(smoothed_count)
        return [
            bytes(row[0]) for row in totals.orderBy(desc("total"), "key").take(limit)
        ]

    def find_position(keys: list[bytes], key: Column) -> Column:
        hex_keys = split(lit(",".join(f"x{key.hex().upper()}" for key in keys)), ",")
        return nullif(array_position(hex_keys, concat(lit("x"), F.hex(key))), lit(0))

    frequent = save(frequent, "frequent")
    word = col("word")
    suffix = substring(word, -2, 2)
    top_words = get_top_keys(frequent, word, (num_classes - 1) // 2)
    word_rank = find_position(top_words, word)
    top_suffixes = get_top_keys(
        frequent.filter(word_rank.isNull()), suffix, num_classes - 1 - len(top_words)
    )
    word_class = coalesce(
        word_rank,
        len(top_words) + find_position(top_suffixes, suffix),
        lit(_RARE_CLASS),
    )
    word_classes = frequent.withColumn("word_class", word_class)
    class_counts = np.zeros(1 + len(top_words) + len(top_suffixes))
    for class_id, total in (
        word_classes.groupBy("word_class").agg(smoothed_count).collect()
    ):
        class_counts[class_id] = total
    class_counts[_RARE_CLASS] += smoothed_total - class_counts.sum()
    return word_classes, class_counts / smoothed_total


def _build_vocabulary(common_words: DataFrame) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return a map from word to 1-based id, plus class and log-count arrays indexed by that id."""
    table = common_words.toArrow()
    word_to_id = {
        word: word_id for word_id, word in enumerate(table["word"].to_pylist(), 1)
    }
    classes = np.append(_RARE_CLASS, table["word_class"].to_numpy()).astype(np.uint16)
    return (
        word_to_id,
        classes,
        np.log10(np.append(0, table["n"].to_numpy()) / _SMOOTHING + 1),
    )


def _join_word_classes(encoded: DataFrame, word_classes: DataFrame) -> DataFrame:
    """Fill in the classes of frequent words that are not in the broadcast vocabulary."""
    word_classes = word_classes.filter(col("word_class") != _RARE_CLASS)
    if word_classes.isEmpty():
        return encoded

    def fill_classes(rows: Rows) -> Rows:
        for row_id, classes, is_rare, updates in rows:
            rare_indices, class_ids = np.array(updates).T
            filled = np.frombuffer(classes, np.uint16).copy()
            rare_positions = np.flatnonzero(
                np.unpackbits(np.frombuffer(is_rare, np.uint8))
            )
            filled[rare_positions[rare_indices]] = class_ids
            yield row_id, filled.tobytes()

    matched_words = encoded.select(
        "row", posexplode("rare").alias("index", "word")
    ).join(word_classes, "word")
    updates = matched_words.groupBy("row").agg(
        collect_list(array("index", "word_class"))
    )
    affected = encoded.select("row", "classes", "is_rare").join(updates, "row")
    filled = save(
        map_rows(affected, fill_classes, "row bigint, filled binary"), "filled"
    )
    classes = coalesce("filled", "classes")
    return encoded.join(filled, "row", "left").withColumn("classes", classes)


def _encode_documents(rows: Rows, vocabulary: Broadcast) -> Rows:
    word_to_id, classes, log_counts = vocabulary.value
    for doc_id, text, held_out in rows:
        tokens = _tokenize(text)
        token_ids = np.fromiter(
            map(word_to_id.get, tokens, repeat(0)), np.intp, len(tokens)
        )
        rare_fields = (
            list(compress(tokens, (token_ids == 0).tolist())),
            np.packbits(token_ids == 0).tobytes(),
        )
        yield doc_id, held_out, classes[token_ids].tobytes(), float(
            log_counts[token_ids].sum()
        ), *rare_fields


def _train(
    encoded: DataFrame,
    model: LogBilinearModel,
    num_tokens: int,
    config: LanguageModelConfig,
) -> np.ndarray:
    """Train on a growing number of shards per round, as averaging works best from a warm start."""

    def fit_shard(
        key: tuple, rows: Rows, initial_parameters: np.ndarray, epoch: int
    ) -> Rows:
        sequences = [np.frombuffer(classes, np.uint16) for (classes,) in rows]
        rng = np.random.default_rng([epoch, *key])
        learning_rate = config.learning_rate
        batch_size = config.batch_size
        noise_samples = config.noise_samples
        yield sum(map(len, sequences)), model.fit(
            initial_parameters, sequences, rng, learning_rate, batch_size, noise_samples
        )

    num_shards = math.ceil(num_tokens / config.shard_tokens)
    shard_id = pmod(xxhash64("doc_id", "classes"), lit(num_shards))
    sharded = encoded.select(shard_id.alias("shard"), "classes")
    parameters = model.initial()
    for epoch in range(config.epochs):
        start_shard = 0
        while start_shard < num_shards:
            end_shard = max(1, start_shard * _ROUND_GROWTH_FACTOR)
            fit_fn = partial(fit_shard, initial_parameters=parameters, epoch=epoch)
            round_shards = sharded.filter(
                col("shard").between(start_shard, end_shard - 1)
            )
            schema = "n bigint, fitted array<float>"
            fitted = map_groups(round_shards, ["shard"], ["classes"], fit_fn, schema)
            parameter_values = fitted.select(
                "n", posexplode("fitted").alias("place", "value")
            )
            weighted_mean = F.sum(col("value").cast("double") * col("n")) / F.sum("n")
            averaged = (
                parameter_values.groupBy("place")
                .agg(weighted_mean.alias("value"))
                .toArrow()
                .sort_by("place")
            )
            if len(averaged):
                parameters = averaged["value"].to_numpy().astype(np.float32)
            start_shard = end_shard
    return parameters


def _score_partition(
    rows: Rows, model: LogBilinearModel, parameters: np.ndarray
) -> Rows:
    """Replace each class sequence with its length and its log10 likelihood ratio over the prior."""
    log_prior = np.log(model.prior)
    while batch := list(islice(rows, _SCORING_BATCH_SIZE)):
        sequences = [np.frombuffer(row[-1], np.uint16) for row in batch]
        log_ratios = (
            model.log_probabilities(parameters, sequences)
            - log_prior[np.concatenate(sequences)]
        )
        offsets = np.cumsum([0, *map(len, sequences[:-1])])
        for row, sequence, log_ratio in zip(
            batch, sequences, np.add.reduceat(log_ratios, offsets).tolist()
        ):
            yield *row[:-1], len(sequence), log_ratio / math.log(10)
