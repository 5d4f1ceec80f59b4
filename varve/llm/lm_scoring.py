"""Document scoring with a log-bilinear language model trained on the whole corpus.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Every training token is
counted and trained on once. The most frequent words have their own symbols in the neural model. Any other word is
predicted as the symbol of its suffix bucket, and then by its smoothed count among the words in that bucket.

The counts table grows with the corpus and stays in Spark. Only a fixed-size head of the most frequent words is
broadcast, which keeps hot keys out of the join that looks up the remaining words (the tail).
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from varve.llm.batches import (
    Columns,
    map_partition_batches,
    per_text,
    sanitize_text,
    materialize_to_parquet,
    iter_text_blocks,
)
from varve.llm.log_bilinear import Adagrad, LogBilinear
from varve.llm.ragged import RaggedArray, bounds_to_row_ids
from varve.llm.words import WHITESPACE_DELIMITED, TokenizedTexts, vocabulary_indices

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""

_BLOCKS_PER_COUNT = 12
_SUFFIX_BUCKETS = 509
_MAX_HEAD_WORD_BYTES = 64
_LEARNING_RATE = 0.1
_STEPS_PER_TASK = 200
_BATCH_TOKEN_BOUNDS = (256, 4096)
_VALUES_PER_CHUNK = 1024


@dataclass(frozen=True)
class ModelConfig:
    """Model size settings, all independent of the corpus.

    Attributes:
        model_words: Number of most frequent words that get their own symbol.
        context: Number of preceding tokens used to predict the next.
        dimensions: Embedding dimension. Must be even.
        head_words: Maximum number of word counts to broadcast; the rest are joined. Must exceed ``model_words``.
        rounds: Relative share of the documents in each training round. In each round, all tasks start from the same
            parameters and their results are averaged. Short initial rounds align their embedding spaces early.
    """

    model_words: int = 7680
    context: int = 3
    dimensions: int = 24
    head_words: int = 2**18
    rounds: tuple[int, ...] = (1, 3, 12)


@dataclass(frozen=True)
class Vocabulary:
    """The head words in descending order of count, and the mapping from words to model symbols.

    ``symbol_of`` lists the symbols of the first ``model_words`` words, then the suffix buckets, then the end token.
    """

    words: pa.Array
    counts: np.ndarray
    model_words: int
    end_count: int
    ending_totals: np.ndarray
    symbol_of: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, min_head_count: int, model_words: int) -> Vocabulary:
        """Build the vocabulary by collecting the head words to the driver.

        Suffix bucket totals use add-one smoothing: each word contributes its count plus 1, and unseen words add 1.
        """
        words = counts.where(col("word") != END_TOKEN)
        head = words.where(_is_head_word(min_head_count)).toArrow()
        head = head.sort_by([("count", "descending"), ("word", "ascending")])
        head_words = head["word"].combine_chunks()
        head_counts = head["count"].to_numpy()
        model_words = min(model_words, len(head))

        last_two_bytes = substring(concat(lit(" "), "word").cast("binary"), -2, 2)
        suffix_bucket = when(
            col("word") != END_TOKEN,
            conv(F.hex(last_two_bytes), 16, 10).cast("int") % _SUFFIX_BUCKETS,
        )
        bucket_sums = dict(
            counts.groupBy(suffix_bucket).agg(F.sum(col("count") + 1)).collect()
        )
        end_count = bucket_sums.get(None, 1) - 1
        suffix_totals = np.array(
            [
                1 + bucket_sums.get(suffix_bucket, 0)
                for suffix_bucket in range(_SUFFIX_BUCKETS)
            ]
        )
        model_word_buckets = _hash_suffixes(
            TokenizedTexts.of(head_words[:model_words], WHITESPACE_DELIMITED)
        )
        np.subtract.at(suffix_totals, model_word_buckets, head_counts[:model_words] + 1)

        symbol_counts = np.concatenate(
            [head_counts[:model_words] + 1, suffix_totals, [end_count + 1]]
        )
        order = np.argsort(-symbol_counts, kind="stable")
        return cls(
            head_words,
            head_counts,
            model_words,
            end_count,
            suffix_totals,
            np.argsort(order),
            symbol_counts[order],
        )

    def encode(self, words: TokenizedTexts, head_indices: np.ndarray) -> RaggedArray:
        """Encode each text as symbols, followed by the end token. ``head_indices`` is -1 for words outside the head."""
        entries = np.where(
            self.is_symbol(head_indices),
            head_indices,
            self.model_words + _hash_suffixes(words),
        )
        symbols = self.symbol_of[np.insert(entries, words.bounds[1:], -1)]
        return RaggedArray(symbols, words.bounds + np.arange(len(words.bounds)))

    def is_symbol(self, head_indices: np.ndarray) -> np.ndarray:
        """Return whether the word at each index has its own symbol."""
        return (head_indices >= 0) & (head_indices < self.model_words)


@dataclass(frozen=True)
class CorpusModel:
    """A trained model with its tail word counts and the total and distinct token counts."""

    vocabulary: Broadcast[Vocabulary]
    network: LogBilinear
    tail_counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame, config: ModelConfig = ModelConfig()) -> CorpusModel:
        """Count tokens and train on every ``doc_id`` and ``text`` row. Empty input makes all symbols equally likely."""
        counts = materialize_to_parquet(token_counts(docs))
        num_tokens, num_distinct = counts.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        min_count = _min_head_count(counts, config.head_words)
        vocabulary = Vocabulary.of(counts, min_count, config.model_words)
        broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
        network = LogBilinear(
            vocabulary.symbol_counts, config.context, config.dimensions
        )
        _train(network, docs, broadcast_vocabulary, num_tokens, config.rounds)
        return cls(
            broadcast_vocabulary,
            network,
            counts.where(~_is_head_word(min_count)),
            num_tokens,
            num_distinct,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row, including duplicates. A null or empty text is scored as just the end token.

        Returns:
            ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training; ``base_score``, the log10
            probability under add-one smoothed unigrams; and ``score``, the log10 probability under the model.
        """
        vocabulary = self.vocabulary
        network = docs.sparkSession.sparkContext.broadcast(self.network)
        schema = "n_tokens bigint, n_known bigint, log_counts double, score double, tail array<string>"
        head_scores = per_text(
            "text",
            lambda texts: _score_with_head_vocabulary(
                texts, vocabulary.value, network.value
            ),
            schema,
        )
        with_row_id = docs.select("doc_id", head_scores.alias("by_head")).withColumn(
            "row", monotonically_increasing_id()
        )
        partial_scores = materialize_to_parquet(
            with_row_id.select("row", "doc_id", "by_head.*")
        )
        tail_scores = (
            partial_scores.select("row", explode("tail").alias("word"))
            .join(self.tail_counts.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("tail_known"),
                F.sum(log10(col("count") + 1)).alias("tail_logs"),
            )
        )
        tail_log_counts = coalesce("tail_logs", lit(0.0))
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        return partial_scores.join(tail_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("tail_known", lit(0))).alias("n_known"),
            (col("log_counts") + tail_log_counts - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("score") + tail_log_counts).alias("score"),
        )


def token_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of every ``word`` and of ``END_TOKEN``, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for blocks in batched(iter_text_blocks(batches), _BLOCKS_PER_COUNT):
            tokens = pa.chunked_array(
                [
                    TokenizedTexts.of(block["text"], WHITESPACE_DELIMITED).strings()
                    for block in blocks
                ]
            )
            yield dict(zip(["word", "count"], pc.value_counts(tokens).flatten()))
            yield {"word": [END_TOKEN], "count": [sum(map(len, blocks))]}

    partial_counts = map_partition_batches(
        docs.select(sanitize_text().alias("text")),
        count_partition,
        "word string, count bigint",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _is_head_word(min_count: int) -> Column:
    return (col("count") >= min_count) & (octet_length("word") <= _MAX_HEAD_WORD_BYTES)


def _min_head_count(counts: DataFrame, head_words: int) -> int:
    """Return the lowest count threshold that selects at most ``head_words`` words."""
    histogram = (
        counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(desc("count"))
    )
    for count, num_words in histogram.take(head_words + 1):
        head_words -= num_words
        if head_words < 0:
            return count + 1
    return 1


def _hash_suffixes(words: TokenizedTexts) -> np.ndarray:
    data = np.frombuffer(words.folded, np.uint8)
    return (
        data[words.ends - 2].astype(np.int64) * 256 + data[words.ends - 1]
    ) % _SUFFIX_BUCKETS


def _score_with_head_vocabulary(
    texts: pa.Array, vocabulary: Vocabulary, network: LogBilinear
) -> Columns:
    """Score texts, treating words outside the head as unseen and returning them in each text's ``tail``."""
    words = TokenizedTexts.of(texts, WHITESPACE_DELIMITED)
    tokens, row_ids = words.strings(), words.owners
    head_indices = vocabulary_indices(tokens, vocabulary.words)
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)[head_indices]
    log_totals = np.log10(vocabulary.ending_totals)[_hash_suffixes(words)]
    in_bucket_log_probs = np.where(
        vocabulary.is_symbol(head_indices), 0, log_counts - log_totals
    )
    symbols = vocabulary.encode(words, head_indices)
    symbol_log_probs = network.log_probabilities(
        network.contexts(symbols), symbols.values
    ) / math.log(10)
    tail = RaggedArray(np.arange(len(head_indices)), words.bounds).where(
        head_indices < 0
    )
    return {
        "n_tokens": symbols.sizes,
        "n_known": symbols.sizes - tail.sizes - (vocabulary.end_count == 0),
        "log_counts": np.bincount(row_ids, log_counts, len(texts))
        + math.log10(vocabulary.end_count + 1),
        "score": np.bincount(bounds_to_row_ids(symbols.bounds), symbol_log_probs)
        + np.bincount(row_ids, in_bucket_log_probs, len(texts)),
        "tail": pa.ListArray.from_arrays(
            pa.array(tail.bounds, pa.int32()), tokens.take(tail.values)
        ),
    }


def _train(
    network: LogBilinear,
    docs: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    num_tokens: int,
    rounds: tuple[int, ...],
) -> None:
    """Train ``network`` in place for one epoch of local stochastic gradient ascent with parameter averaging."""
    optimizer = Adagrad(len(network.parameters), _LEARNING_RATE)
    bucket = pmod(xxhash64("doc_id"), lit(sum(rounds)))
    num_tasks = max(docs.rdd.getNumPartitions(), 1)
    for round_index, num_buckets in enumerate(rounds):
        first_bucket = sum(rounds[:round_index])
        texts = docs.where(
            bucket.between(first_bucket, first_bucket + num_buckets - 1)
        ).select(sanitize_text().alias("text"))
        batch_tokens = int(
            np.clip(
                num_tokens * num_buckets / sum(rounds) / num_tasks / _STEPS_PER_TASK,
                *_BATCH_TOKEN_BOUNDS,
            )
        )
        state = docs.sparkSession.sparkContext.broadcast((network, optimizer))
        mean_state = _weighted_mean(
            _train_each_partition(texts, state, vocabulary, batch_tokens, round_index)
        )
        state.destroy()
        if mean_state.size:
            network.parameters.flat, optimizer.squares[:] = np.split(
                mean_state, [network.parameters.size]
            )


def _train_each_partition(
    texts: DataFrame,
    state: Broadcast[tuple[LogBilinear, Adagrad]],
    vocabulary: Broadcast[Vocabulary],
    batch_tokens: int,
    seed: int,
) -> DataFrame:
    """Train on each partition and return its parameters and optimizer state in chunks, weighted by its token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        (network, optimizer), local_vocab = copy.deepcopy(state.value), vocabulary.value
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        num_tokens = 0
        for block in iter_text_blocks(batches):
            words = TokenizedTexts.of(block["text"], WHITESPACE_DELIMITED)
            symbols = local_vocab.encode(
                words,
                vocabulary_indices(
                    words.strings(), local_vocab.words[: local_vocab.model_words]
                ),
            )
            contexts = network.contexts(symbols)
            order = rng.permutation(len(symbols.values))
            for batch in np.array_split(order, -(-len(order) // batch_tokens)):
                gradient = network.gradient(
                    contexts.take(batch, axis=0), symbols.values[batch], rng
                )
                optimizer.step(network.parameters, gradient)
            num_tokens += len(order)
        if num_tokens:
            values = np.append(network.parameters, optimizer.squares)
            chunks = RaggedArray(
                values,
                np.append(np.arange(0, len(values), _VALUES_PER_CHUNK), len(values)),
            ).to_arrow()
            yield {
                "chunk": range(len(chunks)),
                "weight": [num_tokens] * len(chunks),
                "values": chunks,
            }

    return map_partition_batches(
        texts, train_partition, "chunk int, weight bigint, values array<float>"
    )


def _weighted_mean(chunks: DataFrame) -> np.ndarray:
    """Return the weighted mean of the tasks' vectors.

    Each chunk is summed incrementally by a single task, and only the means are collected to the driver.
    """

    def average_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            values = RaggedArray.of(batch["values"])
            for row, (chunk, weight) in enumerate(
                zip(batch["chunk"].to_pylist(), batch["weight"].to_pylist())
            ):
                sums[chunk] = sums.get(chunk, 0) + weight * np.append(
                    values.row(row), 1.0
                )
        yield {
            "chunk": list(sums),
            "values": [total[:-1] / total[-1] for total in sums.values()],
        }

    means = map_partition_batches(
        chunks.repartition("chunk"),
        average_partition,
        "chunk int, values array<double>",
    )
    return RaggedArray.of(means.toArrow().sort_by("chunk")["values"]).values
