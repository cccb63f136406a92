"""Token counts by byte-pair merging, equal to those of a SentencePiece BPE model, without building ids."""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MEMO_WORDS = 1_000_000
MEMO_LENGTH = 40


class PairMerger(dict):
    """Counts the pieces that byte-pair merging leaves of a text; as a dict, the counts of words met before.

    Symbols start as single characters; one that is no piece itself counts as its UTF-8 bytes. A heap
    holds the adjacent pairs that form a piece, best rank first and leftmost among equals, and a
    linked list holds the symbols that are left. A merge takes one symbol away, so the count is the
    number of initial symbols minus the merges, and no ids are built.
    """

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        # No piece holds a space after another character, or a line break beside anything: merging never
        # crosses such places, and the words between them can be counted alone and remembered.
        cut = all(SPACE not in p.lstrip(SPACE) and ("\n" not in p or len(p) == 1) for p in ranks)
        self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if cut else "(?s).+")

    def merged(self, text: str) -> int:
        ranks, symbols, n = self.ranks, list(text), len(text)
        weight = [1 if s in ranks else len(s.encode()) for s in symbols]
        heap = [(ranks[p], i, p) for i in range(n - 1) if (p := text[i : i + 2]) in ranks]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        count = sum(weight)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right >= n or symbols[left] + symbols[right] != pair or not symbols[left]:
                continue
            count -= weight[left] + weight[right] - 1
            symbols[left], symbols[right], weight[left] = pair, "", 1
            after[left] = beyond = after[right]
            if beyond < n:
                before[beyond] = left
                if (p := pair + symbols[beyond]) in ranks:
                    heapq.heappush(heap, (ranks[p], left, p))
            if (i := before[left]) >= 0 and (p := symbols[i] + pair) in ranks:
                heapq.heappush(heap, (ranks[p], i, p))
        return count

    def __missing__(self, word: str) -> int:
        n = self.merged(word)
        if len(word) <= MEMO_LENGTH:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a text as the model's library gives them, without begin and end tokens."""
        return sum(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


@functools.cache
def load_merger(model_path: str) -> PairMerger:
    """Read the pieces and their ranks from a SentencePiece BPE model file.

    Only models that leave the text as it is (no normalisation, one space put in front) are accepted.
    A Python worker keeps the merger, and with it the words it has counted, from task to task.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    probe = "  ﬁ a\t①  "
    if "".join(model.encode(probe, out_type=str)).count(SPACE) != 1 + probe.count(" "):
        raise ValueError(f"{model_path} changes white space before it merges")
    pieces = range(model.get_piece_size())
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return PairMerger({model.id_to_piece(i): -model.get_score(i) for i in pieces if not any(f(i) for f in special)})


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to the rows of ``docs``.

    Every row stays, repeated ones too; a null or empty text has 0 bytes and tokens. ``model_path`` is
    read by each Python worker. Columns of the input with the new names are replaced.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = load_merger(model_path)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            counts = [merger.count(texts[i].as_py()) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=[*batch.schema.names[:-1], "n_tokens"])

    kept = docs.drop("n_bytes", "n_tokens", "over_limit", *([text] if text in ("n_bytes", "n_tokens", "over_limit") else []))
    source = docs.select(*[docs[c] for c in kept.columns if c != text], F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), docs[text].alias("n_tokens"))
    schema = source.drop("n_tokens").withColumn("n_tokens", F.lit(0).cast("long")).schema
    return source.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)
