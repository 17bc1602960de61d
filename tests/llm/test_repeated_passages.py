import random

import numpy as np

from leafline.llm import repeated_passages as r


def test_rolling_hash_depends_on_the_last_bytes_only():
    octets = np.random.default_rng(1).integers(0, 256, 500, dtype=np.uint8)
    plain, h = [], 0
    for b in octets:
        h = (2 * h + int(r.GEAR[b])) % 65536
        plain.append(h)
    assert r.gear_hash(octets)[r.GEAR_BYTES:].tolist() == plain[r.GEAR_BYTES:]


def test_shared_passages_are_found_and_clean_rows_are_not(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghiéß", k=rng.randint(3, 9))) for _ in range(n))
    shared = [prose(60) for _ in range(20)]
    rows = [(k, prose(rng.randint(0, 90)) + " " + shared[k % 20] + " " + prose(rng.randint(0, 90))) for k in range(80)]
    rows += [(k, prose(100)) for k in range(80, 140)] + [(140, None), (141, ""), (None, shared[0]), (142, (prose(30) + " ") * 3), (143, rows[0][1]), (143, rows[0][1])]
    found = r.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id for x in found} == {*range(80), 143}
    held = dict(rows)
    for x in found:
        if x.doc_id < 80:
            part = held[x.doc_id].encode()[x.start:x.end]
            assert len(part) >= r.MIN_BYTES and part[:r.MIN_BYTES] in held[x.first_doc_id].encode()


def test_one_copy_is_left_without_the_passages_of_other_rows(spark):
    rng = random.Random(8)
    x, y, z = (" ".join("".join(rng.choices("abcdefghi", k=rng.randint(3, 9))) for _ in range(150)) for _ in range(3))
    left = {1: x + y, 2: x + y + z, 3: y + z}
    found = r.repeated_passages(spark.createDataFrame(list(left.items()), "doc_id long, text string")).collect()
    octets = {k: bytearray(t.encode()) for k, t in left.items()}
    for p in found:
        if p.first_doc_id != p.doc_id:
            octets[p.doc_id][p.start:p.end] = b"-" * (p.end - p.start)
    assert octets[1].decode() == x + y and z in octets[2].decode()
    assert len(octets[3].replace(b"-", b"")) < 2 * r.MIN_BYTES


def test_repeating_patterns_are_cut_too(spark):
    words = ["de", "Whst", "inter", "longerword", "ab cd"]
    rows = [(2 * k + side, f"{side} some{k} words{side} before " + f"{w} " * 150 + f"and {side} after{k}") for k, w in enumerate(words) for side in (0, 1)]
    found = r.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id for x in found} == set(range(10))


def test_no_documents(no_docs):
    assert r.repeated_passages(no_docs).count() == 0
