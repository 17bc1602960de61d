from leafline.llm import licences as l

MIT = l.KNOWN[0][1]


def test_canonical_forms_meet(spark, docs):
    texts = {1: MIT, 2: "Copyright (c) 2020 Someone\n\n" + MIT.upper().replace(",", " ;"), 3: "Some words.\nReleased under the MIT Licence!\nreleased under the mit license",
             4: "Licensed under CC BY-Non-Commercial", 5: "words\n licensed under the apache license version 2 0 \nReleased under the MIT License.", 6: None, 7: "", 8: MIT[:-20], 9: "\n\n"}
    rows = spark.createDataFrame(list(texts.items()) + [(1, MIT)], "doc_id long, text string")
    got = [(r.doc_id, r.text_licence, r.licences, r.n_notices) for r in l.find_licences(rows, l.known_licences(spark)).collect()]
    assert len(got) == 10
    got = {g[0]: g[1:] for g in got}
    assert got[1][:2] == got[2][:2] == ("MIT", ["MIT"])
    assert got[3] == (None, ["MIT"], 2)
    assert got[5] == (None, ["Apache-2.0", "MIT"], 2)
    assert all(got[k] == (None, [], 0) for k in (4, 6, 7, 8, 9))


def test_whole_licence_files_are_found(spark):
    held = dict(reversed(l.full_texts()))
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0"} <= held.keys()
    # The holders are made up for the test.
    head = "Copyright (c) 2021, Some One\nAll rights reserved.\n\n"
    texts = [*held.items(), ("MIT", "MIT License\n\n" + head + MIT), ("MIT", "The MIT License (MIT)\n\n" + head + MIT),
             ("BSD-3-Clause", "BSD 3-Clause License\n\n" + head + held["BSD-3-Clause"]),
             ("Apache-2.0", held["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Some One"))]
    rows = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text_licence for r in l.find_licences(rows, l.known_licences(spark)).collect()}
    assert [got[k] for k in range(len(texts))] == [name for name, _ in texts]


def test_no_documents_or_licences(spark, docs, no_docs):
    known = l.known_licences(spark)
    assert l.find_licences(no_docs, known).count() == 0
    assert l.find_licences(docs, known.where("licence = ''")).where("n_notices > 0").count() == 0
