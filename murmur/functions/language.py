"""Per-row language identification as a native Spark expression.

No pretrained language model is assumed. The detector first decides the script by
counting characters per Unicode block; Devanagari text is Hindi. Latin text is scored
against short lists of very frequent function words of each supported language, and the
language with the most distinct hits wins (earlier languages win ties). A blank text is
'UND', as is text where nothing scores. The result depends only on the row's own text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.text import WHITESPACE_CHARS, col_of

# Frequent function words per language (lower case). The lists avoid words that are
# common in more than one of these languages, so a hit is evidence for one language.
FUNCTION_WORDS = {
    "EN": [
        "the", "and", "of", "to", "is", "was", "my", "that", "it", "for", "with", "have", "this",
        "they", "not", "be", "are", "but", "from", "at", "by", "me", "been", "had", "has", "were",
        "will", "would", "which", "their", "there", "what", "when", "you", "your", "we", "our",
        "any", "all", "after", "about", "because", "did", "so", "if", "or", "i", "an", "on", "no",
        "them", "then", "than", "only", "again", "even", "still", "over", "into", "said", "told",
    ],
    "FR": [
        "le", "les", "des", "du", "est", "et", "je", "une", "pour", "pas", "qui", "dans", "sur",
        "avec", "mon", "ma", "mes", "nous", "vous", "ils", "elle", "cette", "ce", "sont", "été",
        "mais", "ou", "aux", "au", "par", "plus", "leur", "très", "ai", "ont", "fait", "être",
        "avoir", "sans", "toujours", "depuis", "après", "aucun", "aucune", "banque", "compte",
    ],
    "ES": [
        "el", "los", "las", "del", "y", "una", "por", "para", "con", "mi", "mis", "su", "sus",
        "pero", "como", "está", "fue", "han", "lo", "al", "muy", "sin", "sobre", "también",
        "cuenta", "banco", "porque", "cuando", "hasta", "desde", "nunca", "todavía", "ningún",
    ],
    "DE": [
        "der", "das", "und", "ist", "ich", "nicht", "ein", "eine", "mit", "von", "zu", "den",
        "dem", "auf", "für", "sich", "auch", "mein", "meine", "wir", "wurde", "hat", "haben",
        "bei", "aus", "nach", "oder", "aber", "noch", "kein", "keine", "konto", "seit", "wurden",
    ],
}

# Runs of Devanagari and of Latin letters; a text with at least as many Devanagari runs
# (words) as Latin ones is Hindi. Counting runs costs one match per word.
_DEVANAGARI_RUN = r"\p{InDevanagari}+"
_LATIN_RUN = r"[A-Za-z\x{C0}-\x{24F}]+"
# Lower-case Latin word pieces used for function-word scoring.
_NOT_LATIN_LOWER = r"[^a-z\x{DF}-\x{FF}]+"
# Newline characters removed before judging.
_NEWLINES = "\r\n"
_ALL_WORDS = [w for words in FUNCTION_WORDS.values() for w in words]
_WORD_LANGUAGE = {w: code for code, words in FUNCTION_WORDS.items() for w in words}


def _function_word_language(text: Column) -> Column:
    """Language with the most distinct function words in the text, NULL when none.

    The distinct hits are folded into per-language counts by one ``aggregate``, whose
    finish step picks the winner (earlier languages win ties); every costly
    sub-expression appears once, so it is evaluated once per row.
    """
    hits = F.array_intersect(F.split(F.lower(text), _NOT_LATIN_LOWER, -1), F.array(*[F.lit(w) for w in _ALL_WORDS]))
    lookup = F.create_map(*[x for w, code in _WORD_LANGUAGE.items() for x in (F.lit(w), F.lit(code))])
    codes = list(FUNCTION_WORDS)
    zero = F.struct(*[F.lit(0).alias(code) for code in codes])

    def merge(acc, word):
        lang = F.element_at(lookup, word)
        return F.struct(*[(acc[code] + F.when(lang == code, 1).otherwise(0)).alias(code) for code in codes])

    def finish(acc):
        top = F.greatest(*[acc[code] for code in codes])
        pick = F.when(top == 0, F.lit(None).cast("string"))
        for code in codes:
            pick = pick.when(acc[code] == top, F.lit(code))
        return pick

    return F.aggregate(hits, zero, merge, finish)


def detect_language(c: str | Column) -> Column:
    """Upper-case language code of a text: 'EN', 'HI', 'FR', 'ES', 'DE', or 'UND'.

    Blank or NULL text is 'UND'. Text with at least as many Devanagari words as Latin
    ones is 'HI'. Otherwise the function-word vote decides, on the text with its line
    breaks removed; 'UND' when no function word occurs.
    """
    raw = col_of(c)
    blank = F.coalesce(F.length(F.translate(raw, WHITESPACE_CHARS, "")) == 0, F.lit(True))
    deva = F.regexp_count(raw, F.lit(_DEVANAGARI_RUN))
    latin = F.regexp_count(raw, F.lit(_LATIN_RUN))
    vote = F.coalesce(_function_word_language(F.translate(raw, _NEWLINES, "")), F.lit("UND"))
    # Texts without Devanagari (most English ones) skip the Latin-run count.
    return (
        F.when(blank, F.lit("UND"))
        .when(deva == 0, vote)
        .when(deva >= F.greatest(latin, F.lit(1)), F.lit("HI"))
        .otherwise(vote)
    )
