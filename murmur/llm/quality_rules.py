"""Line-first cleaning: judge lines, drop those that fail, then judge the document.

Every line is tested for symbols and exclamation marks instead of punctuation, for
navigation (separators, runs of menu entries), for shouting, for one word said over and
over, and for boilerplate phrases. Lines that fail are removed. A document is rejected when
it loses more than a given share of its words, has too few words, or repeats itself too much.

The longer a clean text is, the more of its words and three-word windows have occurred before.
Repetition is therefore judged in pieces of fixed size that cover the whole line or text, and,
over a whole long text, by windows too long to recur by chance. `base_failed` is the plain rule:
too few words, or too many in three-word windows that occur twice anywhere in the text.

A missing or empty text has no words and is rejected. Equal rows get equal verdicts. Columns
of the input are kept, except that the columns named in `VERDICT` replace columns of the
same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.words import split_words

VERDICT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words",
           "base_failed", "kept", "clean_text")
_RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_lost_words long, base_failed boolean, kept boolean, clean_text string")

LINE_PIECE = 500  # words; clean prose has far more than a fifth of distinct words in so many
TEXT_PIECE = 5000  # words
LONG_WINDOW = 12  # words; clean prose hardly ever repeats so many in a row

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = (b".", b"!", b"?", b":", b";", b",", b'"', b")", "…".encode(), "”".encode(), "»".encode())
# Phrases of notices and menus, in lower case.
BOILERPLATE = (
    b"all rights reserved", b"accept cookies", b"cookie policy", b"privacy policy", b"terms of use",
    b"terms of service", b"enable javascript", b"subscribe to our newsletter", b"click here to",
    b"share on facebook", b"skip to content",
)
_SYMBOL_BYTES = SYMBOLS.encode()
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _UPPER + bytes(range(ord("a"), ord("z") + 1))


def _count(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of `size` words that occur more than once in the sequence."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    window = ids[:count]
    for shift in range(1, size):  # renumbered at each step, so products can't overflow
        window = np.unique(window * len(known) + ids[shift:shift + count], return_inverse=True)[1]
    twice = np.bincount(window)[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(size):
        covered[shift:shift + count] |= twice
    return int(covered.sum())


def pieces(words: list[bytes], size: int) -> list[list[bytes]]:
    """Consecutive pieces that cover all words; their sizes differ by one at most and don't exceed `size`."""
    count = max(1, -(-len(words) // size))
    bounds = [len(words) * i // count for i in range(count + 1)]
    return [words[a:b] for a, b in zip(bounds, bounds[1:])]


def repeats_itself(words: list[bytes], repeated: int, max_repeated: float) -> bool:
    """Whether too much of a text is repetition, whatever its length; `repeated` is its `repeated_words`."""
    most = max_repeated * len(words)
    if repeated <= most or len(words) <= TEXT_PIECE:
        return repeated > most
    return sum(map(repeated_words, pieces(words, TEXT_PIECE))) > most or repeated_words(words, LONG_WINDOW) > most


def line_fails(line: bytes, words: list[bytes]) -> bool:
    """Whether one line with words is navigation, boilerplate or no prose."""
    n = len(words)
    if 3 * (_count(line, _SYMBOL_BYTES) + _count(line, b"!")) >= n > 3:
        return True  # symbols where prose has punctuation; separators of menus
    if n >= 5 and 10 * _count(line, _UPPER) > 7 * _count(line, _LETTERS):
        return True
    if n >= 20 and 5 * sum(len(set(piece)) for piece in pieces(words, LINE_PIECE)) < n:
        return True
    return n <= 30 and any(phrase in line.lower() for phrase in BOILERPLATE)


def _in_menu(lines: list[list[bytes]], least: int = 5) -> list[bool]:
    """Which lines are in a run of at least `least` short lines without sentence marks."""
    out, start = [False] * len(lines), 0
    for i in range(len(lines) + 1):
        if i == len(lines) or not lines[i] or len(lines[i]) > 3 or lines[i][-1].endswith(SENTENCE_MARKS):
            if i - start >= least:
                out[start:i] = [True] * (i - start)
            start = i + 1
    return out


def judge(text: str | None, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.5) -> tuple:
    """The values of `VERDICT` for one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    lines = data.split(b"\n")
    split = [line.split() for line in lines]
    words = [word for line in split for word in line]
    menu = _in_menu(split)
    seen, kept, n_dup, lost = set(), [], 0, 0
    for i, (line, own) in enumerate(zip(lines, split)):
        if own:
            n_dup += line in seen
            seen.add(line)
            if menu[i] or line_fails(line, own):
                lost += len(own)
                continue
        kept.append(line)
    n = len(words)
    repeated = repeated_words(words)
    failed = n < min_words or repeated > max_repeated * n
    word_bytes = b"".join(words)
    continuation = bytes(range(0x80, 0xC0))
    return (n, len(word_bytes) - _count(word_bytes, continuation), _count(data, _SYMBOL_BYTES), n_dup, repeated, lost,
            failed, n >= min_words and not repeats_itself(words, repeated, max_repeated) and lost <= max_lost * n,
            b"\n".join(kept).decode("utf-8", "surrogatepass") if lost else (text or ""))


def apply_quality_rules(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: float = 0.5,
                        max_lost: float = 0.5) -> DataFrame:
    """Add the columns of `VERDICT` to every row. `clean_text` is the text without the lines
    that failed; `kept` tells whether the document passes."""

    @F.pandas_udf(_RESULT)
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for start in range(0, len(texts), 500):  # so that few cleaned texts are held at once
                rows = [judge(t, min_words, max_repeated, max_lost) for t in texts.iloc[start:start + 500]]
                yield pd.DataFrame(rows, columns=VERDICT)

    own = [c for c in docs.columns if c not in VERDICT]
    # called non-deterministic, so that a filter on the verdict doesn't judge every text once more
    judged = docs.select(*own, verdict.asNondeterministic()(F.col(text)).alias("__verdict"))
    return judged.select(*own, "__verdict.*")
