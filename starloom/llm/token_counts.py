"""How many tokens a byte-pair vocabulary makes of each text, without making the tokens.

A text starts as one symbol per character. The adjacent pair that forms the vocabulary
piece of lowest rank merges first (leftmost on ties), until no pair forms a piece; the
count is symbols minus merges. Characters outside the vocabulary count one token per
UTF-8 byte.

No vocabulary piece holds a space after another character, so no merge crosses the start
of a run of spaces: a text splits there into words, whose counts are kept in a bounded
table per worker process.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import map_batches

SPACE = "▁"
_WORD = re.compile(" +[^ ]*")
_AT = (1 << 32) - 1


def load_ranks(model_path: str) -> dict[str, int]:
    """Rank by piece of a sentencepiece BPE model file, with plain spaces (lower merges first).

    Raises ValueError for models whose pieces cross words, which need other rules.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    scores = {
        model.id_to_piece(i).replace(SPACE, " "): model.get_score(i)
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }
    if any(" " in piece.lstrip(" ") for piece in scores):
        raise ValueError(f"{model_path} has pieces that cross words")
    order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return {piece: order[score] for piece, score in scores.items()}


def merged_count(symbols: list[str], ranks: dict[str, int]) -> int:
    """Symbols left after all merges, by a heap of pairs over a linked list.

    A heap entry is the pair's rank above the position of its left symbol, in one number.
    """
    size = count = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    rank = ranks.get
    heap = [(found << 32) + at for at, found in enumerate(map(rank, map(add, symbols, symbols[1:]))) if found is not None]
    heapify(heap)
    while heap:
        top = heappop(heap)
        at = top & _AT
        right = after[at]
        if right >= size or not symbols[at]:
            continue
        pair = symbols[at] + symbols[right]
        if rank(pair) != top >> 32:
            continue  # one of the two has merged since
        symbols[at], symbols[right] = pair, ""
        count -= 1
        after[at] = following = after[right]
        if following < size:
            before[following] = at
            if (found := rank(pair + symbols[following])) is not None:
                heappush(heap, (found << 32) + at)
        previous = before[at]
        if previous >= 0 and (found := rank(symbols[previous] + pair)) is not None:
            heappush(heap, (found << 32) + previous)
    return count


class WordCounts(dict):
    """Token count by word, worked out when first asked for; the first ``limit`` words are kept."""

    def __init__(self, ranks: dict[str, int], limit: int = 1_500_000) -> None:
        super().__init__()
        self.ranks, self.limit = ranks, limit
        #: Neighbouring characters of some piece; no merge joins any others.
        self.joined = {piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)}

    def __missing__(self, word: str) -> int:
        if len(word) == 1:
            total = 1 if word in self.ranks else len(word.encode())
        elif len(word) <= 64 and word[-2:] not in self.joined:  # mostly a word and its full stop or comma
            total = self[word[:-1]] + self[word[-1]]
        else:
            symbols = list(word)
            total = merged_count(symbols, self.ranks)
            total += sum(len(symbol.encode()) - 1 for symbol in symbols if len(symbol) == 1 and symbol not in self.ranks)
        if len(self) < self.limit and len(word) <= 64:
            self[word] = total
        return total

    def of_text(self, text: str) -> int:
        """Tokens of a whole text; none for an empty one."""
        if not text:
            return 0
        return sum(map(self.__getitem__, _WORD.findall(" " + text.replace(SPACE, " "))))


_kept: dict[int, WordCounts] = {}  # of this worker process, which outlives its tasks


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    NULL texts count as empty, with no tokens; repeated rows and NULL ids each give their
    own row; other columns are ignored. The vocabulary (a fixed file) is sent to the tasks.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(load_ranks(model_path))
    key = hash(uuid.uuid4())
    id_type = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _kept:
            _kept.clear()
            _kept[key] = WordCounts(shared.value)
        counts = _kept[key]
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            yield pa.record_batch(
                {
                    "id": batch.column(0),
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "n_tokens": pa.array((counts.of_text(text.as_py()) for text in texts), pa.int64()),
                }
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = map_batches(rows, count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
