"""Small test corpora. All text is synthetic and generated from syllables."""

import random
import re

from tests.support.frames import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

LANGUAGES = {
    "en": (
        "the of and to in is it that".split(),
        "th er on an re he ing tion ly wh st ble".split(),
    ),
    "de": (
        "der die und in den von zu das".split(),
        "sch ung keit ver ge ach ein lich pf tz ü ß".split(),
    ),
    "es": (
        "de la que el en y los se".split(),
        "ción ado mente ñ rr ll ue os ez ja í co".split(),
    ),
}


def generate_text(seed: int, num_words: int = 120, language: str = "en") -> str:
    rng = random.Random(seed)
    stopwords, syllables = LANGUAGES[language]
    words = [
        (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows):
    return make_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df, *column_names: str):
    return df.selectExpr("*", *(f"'carried' AS `{name}`" for name in column_names))


# Covers nulls in every column, blank and very long texts, unusual whitespace, and duplicate rows and ids.
EDGE_CASE_DOCS = [
    make_document(9001, None),
    make_document(9002, ""),
    make_document(9003, " \t\r\n\x0b\x0c"),
    make_document(9004, "Één\xa0WOORD \U0001f600\x1c\x00 x\x85y z"),
    make_document(9005, generate_text(1), None, None),
    make_document(None, generate_text(2)),
    make_document(None, None, None, None),
    make_document(9006, generate_text(3)),
    make_document(9006, generate_text(3)),
    make_document(9006, generate_text(4)),
    make_document(-(2**62), generate_text(5, 60_000)),
]
