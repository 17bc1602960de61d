import random
import sys
import unicodedata

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leafline.llm.word_tokens import encode_texts, tokenizer_path


@pytest.mark.parametrize("text", ["VALİLİĞİ.", "İ! x", "क़. a", "ŉ. b", "Σ. ΑΣ, c"])
def test_letters_that_normalization_splits(text):
    library = Tokenizer.from_file(tokenizer_path())
    ids = next(encode_texts(pa.array([text]), tokenizer_path()))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_random_texts_of_all_letters_marks_and_spaces():
    rng = random.Random(3)
    every = [chr(c) for c in range(sys.maxunicode) if unicodedata.category(chr(c))[0] in "LMZ" and not 0x3400 <= c <= 0xD7FF]
    marks, latin = list("!#$%&*),.:;?'-<|>\n\t \x0b\x85"), [chr(c) for c in range(0xC0, 0x250)]
    texts = ["".join(rng.choice(rng.choice([every, marks, latin, list("İıſŉ ")])) for _ in range(rng.randint(1, 40))) for _ in range(20000)]
    library = Tokenizer.from_file(tokenizer_path())
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = [ids.tolist() for ids in encode_texts(pa.array(texts), tokenizer_path())]
    assert [t for t, a, b in zip(texts, got, want) if a != b] == []
