import os

from tokenizers import Tokenizer

from corpus_rows import documents, odd_texts, prose, with_clashes
from staffscope.llm.token_counts import BytePairCounter, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark):
    texts = [*odd_texts(), " ".join(prose(3, 30_000))]
    encoded = Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)
    expected = [(i, len((t or "").encode()), len(e.ids), len(e.ids) > 1024) for i, (t, e) in enumerate(zip(texts, encoded, strict=True))]
    got = sorted(map(tuple, token_counts(with_clashes(documents(spark, texts))).collect()))
    assert [(g, w, texts[g[0]]) for g, w in zip(got, expected, strict=True) if g != w] == []


def test_rows_without_id_and_no_rows(spark):
    assert [tuple(r) for r in token_counts(documents(spark, ["a b", "a b"], [None, None])).collect()] == [(None, 3, 2, False)] * 2
    assert token_counts(documents(spark, [])).collect() == []


def test_long_words_merge_as_in_the_library():
    counter, library = BytePairCounter(FILE), Tokenizer.from_file(FILE)
    for word in ("ab" * 3_000, "a" * 4_097, "thethethe" * 500, "antidisestablishmentarianism" * 40):
        assert counter.word_count(word.encode()) == len(library.encode(word, add_special_tokens=False).ids)
