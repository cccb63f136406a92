"""Language labels of texts, and of the spans of texts that mix languages."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.blocks import BLOCK_BYTES, Block, byte_set, pieces, text_blocks, word_spans
from finmart.llm.grams import BLANK, BREAKS, gram_counts, packed_grams

ORDER = 4
UNSEEN = np.iinfo(np.int64).max
SWITCH_PENALTY = 14.0
UNKNOWN = "und"
LEAST_SHARE = 0.002
SAMPLE_ROWS = 10_000

# First bytes of the characters of a script's range in UTF-8: Latin (ASCII letters count as Latin),
# Greek, Cyrillic, Armenian and Hebrew, Arabic and Syriac, scripts of India and South-East Asia,
# Georgian to Khmer, Japanese and Chinese, Korean, characters beyond the basic plane.
SCRIPT_RANGES = ((0xC2, 0xCC), (0xCD, 0xCF), (0xD0, 0xD4), (0xD5, 0xD7), (0xD8, 0xDF), (0xE0, 0xE0), (0xE1, 0xE1), (0xE2, 0xE9), (0xEA, 0xEE), (0xEF, 0xF4))
LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
_SCRIPT = np.zeros(256, np.int8)
for _i, (_low, _high) in enumerate(SCRIPT_RANGES):
    _SCRIPT[_low : _high + 1] = _i


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word (row of ``scores``) on the best path, which pays ``penalty`` for each switch.

    Where no stretch of words gains half the penalty by leaving the best single language, that language is
    the best path: a path with k stretches of other languages switches at least k / 2 times. All else goes
    through the Viterbi recursion.
    """
    n, kinds = scores.shape
    single = int(scores.sum(0).argmax())
    gain = np.cumsum(scores - scores[:, single : single + 1], 0)
    low = np.minimum(np.minimum.accumulate(gain, 0), 0)
    rise = gain.copy()
    rise[1:] -= low[:-1]
    if rise.max() <= penalty / 2:
        return np.full(n, single)
    # A step has few numbers, for which plain Python is faster than an array.
    came, total = array("i"), [0.0] * kinds
    for row in scores.tolist():
        best = max(total)
        top, least = total.index(best), best - penalty
        came.extend([k if x >= least else top for k, x in enumerate(total)])
        total = [(x if x >= least else least) + y for x, y in zip(total, row, strict=True)]
    path = np.empty(n, np.int64)
    at = total.index(max(total))
    for i in range(n - 1, -1, -1):
        path[i] = at
        at = came[i * kinds + at]
    return path


@dataclass
class LanguageModel:
    """``grams``: every n-gram of the training texts in order, then ``UNSEEN``; ``weights``: their log-probabilities by language; ``writes``: which scripts a language is written in."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    writes: np.ndarray

    def word_scores(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and log-likelihoods by language of all words, and where each text's words begin. Long texts are scored in pieces."""
        parts, at = [], 0
        for piece in pieces(block, BLOCK_BYTES, BREAKS):
            starts, ends, scores, bounds = self._piece_scores(piece)
            if len(piece.data) == len(block.data):
                return starts, ends, scores, bounds
            parts.append((starts + at, ends + at, scores))
            at += len(piece.data)
        starts, ends, scores = (np.concatenate(x) for x in zip(*parts, strict=True))
        return starts, ends, scores, np.array([0, len(starts)])

    def _piece_scores(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``word_scores``. A language that isn't written in a word's script is no candidate for it, unless none is."""
        grams = packed_grams(block, ORDER)
        row = np.searchsorted(self.grams, grams)
        row[self.grams[row] != grams] = len(self.grams) - 1
        weights = self.weights[row]
        weights[grams == BLANK] = 0
        total = np.zeros((len(grams) + 1, len(self.languages)))
        np.cumsum(weights, 0, out=total[1:])
        starts, ends, at = word_spans(block, BREAKS)
        scores = total[ends] - total[starts]
        if len(starts):
            script = np.maximum.reduceat(_SCRIPT[block.data], starts)
            ruled_out = ~self.writes[:, script].T
            ruled_out[ruled_out.all(1)] = False
            scores[ruled_out] -= 1000
        return starts, ends, scores, at

    def label(self, column: pa.Array) -> tuple[list[str], list[float], list[list[dict]]]:
        names, shares, spans = [UNKNOWN] * len(column), [0.0] * len(column), [[] for _ in range(len(column))]
        if not self.languages:
            return names, shares, spans
        for block in text_blocks(column, max(1, BLOCK_BYTES // len(self.languages))):
            starts, ends, scores, at = self.word_scores(block)
            letter = np.zeros(len(block.data) + 1, np.int32)
            np.cumsum(LETTERS[block.data] | (block.data >= 0x80), out=letter[1:])
            for i in range(block.texts):
                low, high = block.bounds[i], block.bounds[i + 1]
                if at[i] == at[i + 1] or letter[high] == letter[low]:
                    continue
                if not LETTERS[block.data[low:high]].any() and not any(c.isalpha() for c in block.data[low:high].tobytes().decode()):
                    continue
                s, e = starts[at[i] : at[i + 1]], ends[at[i] : at[i + 1]]
                path = best_path(scores[at[i] : at[i + 1]])
                new = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
                last = np.r_[new[1:], len(path)] - 1
                size = np.bincount(path[new], letter[e[last]] - letter[s[new]], len(self.languages))
                k, row = int(size.argmax()), block.first + i
                names[row], shares[row] = self.languages[k], float(size[k] / max(size.sum(), 1))
                spans[row] = [{"lang": self.languages[path[a]], "start": int(s[a] - low), "end": int(e[b] - low)} for a, b in zip(new, last, strict=True)]
        return names, shares, spans


def train(docs: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Count the n-grams of a sample of about ``sample_rows`` texts of each language, all of them if it has no more.

    What comes to the driver, and from there to the tasks, is one count for each n-gram of a language in the sample. It
    is drawn by a hash of the text, so it is the same in every run.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    found = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(found)
    if not languages:
        return LanguageModel([], np.array([UNSEEN]), np.zeros((1, 0), np.float32), np.zeros((0, len(SCRIPT_RANGES)), bool))
    number = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("lang")) - 1
    share = F.element_at(F.array(*[F.lit(min(1.0, sample_rows / found[x])) for x in languages]), F.col("number").cast("int") + 1)
    rows = rows.withColumn("number", number).where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    found = gram_counts(rows, "text", "number", ORDER).toArrow()
    label, grams, n = (found[c].to_numpy() for c in ("label", "gram", "n"))
    known, row = np.unique(grams, return_inverse=True)
    table = np.zeros((len(known) + 1, len(languages)))
    table[row, label] = n
    weights = np.log((table + 0.5) / (table.sum(0) + 0.5 * max(len(known), 1)))
    last = grams & 255
    scripts = np.zeros((len(languages), len(SCRIPT_RANGES)))
    lead = (last < 0x80) | (last >= 0xC0)
    np.add.at(scripts, (label[lead], _SCRIPT[last[lead]]), n[lead])
    return LanguageModel(languages, np.append(known, UNSEEN), weights.astype(np.float32), scripts > LEAST_SHARE * scripts.sum(1, keepdims=True))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to the rows of ``docs``, dropping the text.

    ``spans`` has the language and the byte range of each stretch of words; ``lang_pred`` is the language
    with the most letters, ``score`` its share of them. A text without letters, empty or null is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares, found = shared.value.label(batch.column(batch.num_columns - 1))
            new = [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(found, spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[*batch.schema.names[:-1], "lang_pred", "score", "spans"])

    kept = [docs[c] for c in docs.columns if c not in (text, "lang_pred", "score", "spans")]
    rows = docs.select(*kept, docs[text].alias("lang_pred"))
    schema = rows.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0), "spans": F.expr("CAST(NULL AS array<struct<lang string, start bigint, end bigint>>)")}).schema
    return rows.mapInArrow(labelled, schema)
