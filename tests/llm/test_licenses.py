import random
import re

from tests.llm.texts import ODD_TEXTS, documents, sentence
from wardline.llm.licenses import TEMPLATES, find_licenses, licence_texts


def pair_list(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))] if words else []


def pairs(text):
    return set(pair_list(text))


KNOWN = [(name, pairs(t), len(pair_list(t))) for name, t in TEMPLATES + licence_texts()]


def brute_force(text, limit):
    out = {}
    text = text or ""
    passages = [[(mine, t) for t in KNOWN] for mine in map(pairs, {text, *text.split("\n"), *re.split(r"\n\s*\n", text)})]
    every = pair_list(text)
    passages += [[(set(every[i:i + t[2]]), t) for t in KNOWN if pair in t[1]] for i, pair in enumerate(every)]
    for passage in passages:
        scores = [(2 * len(mine & want) / (len(mine) + len(want)), name) for mine, (name, want, _) in passage if mine]
        for score, name in scores:
            if score >= limit and score == max(scores)[0]:
                out[name] = max(out.get(name, 0), score)
    return sorted(out.items())


def test_equals_comparison_with_every_template(spark):
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    for _, template in TEMPLATES * 6:
        words = template.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(["other", "The", ""])
        notice = rng.choice([" ", "\n", "  "]).join(words)
        texts.append(f"{sentence(rng, 30)}\n{rng.choice(['', chr(10)])}{rng.choice([notice, notice.upper()])}\n\n{sentence(rng, 9)}")
    for limit in (0.6, 0.8):
        rows = find_licenses(documents(spark, texts), min_similarity=limit).collect()
        found = {r.doc_id: [(f.licence, f.similarity) for f in r.licences] for r in rows}
        assert found == {i: brute_force(text, limit) for i, text in enumerate(texts)}
        assert sum(map(bool, found.values())) > 40


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, ["x\nAll rights reserved"]).selectExpr("*", "1 AS found", "2 AS licences")
    assert [f.licence for f in find_licenses(docs).first().licences] == ["all rights reserved"]
    assert find_licenses(docs.limit(0)).count() == 0


def names(spark, texts, **options):
    rows = find_licenses(documents(spark, texts), **options).collect()
    return [[f.licence for f in r.licences] for r in sorted(rows)]


def test_notices_inside_longer_passages(spark):
    mit = max((t for name, t in TEMPLATES if name == "MIT"), key=len).split()
    comment = "\n".join(f" * {' '.join(mit[i:i + 9])}" for i in range(0, len(mit), 9))
    assert names(spark, [
        "Copyright 2020 Example Press. All rights reserved.",
        "Text by Jane Roe. Licensed under CC BY 4.0. Contact the editors for details.",
        f"/*\n * {sentence(random.Random(4), 70)}\n{comment}\n * {sentence(random.Random(5), 70)}\n */\nint main() {{}}",
        "The editors reserved all seats and have no rights.",
    ]) == [["all rights reserved"], ["CC-BY-4.0"], ["MIT"], []]


def test_templates_of_one_word(spark):
    assert names(spark, ["It is copyleft, they say", "x\nCopyleft\ny", "copy left"], templates=[("free", "Copyleft")]) == [["free"], ["free"], []]


def test_standard_headers_and_variants(spark):
    found = names(spark, [
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as "
        "published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\nimport os",
        "// This library is free software; you can redistribute it and/or\n// modify it under the terms of the GNU Lesser General Public\n"
        "// License as published by the Free Software Foundation; either\n// version 2.1 of the License, or (at your option) any later version.",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "The photos are under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License, see below.",
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License; additional terms may apply.",
    ])
    assert found == [["GPL-3.0"], ["LGPL-2.1"], ["BSD"], ["CC-BY-SA-4.0"], ["CC-BY-NC-ND-3.0"], ["CC-BY-SA-4.0"]]


def test_full_texts_inside_other_text(spark):
    texts = licence_texts()
    rng = random.Random(6)
    found = names(spark, [f"{sentence(rng, 300)} {text} {sentence(rng, 300)}" for _, text in texts])
    assert all(name in licences for (name, _), licences in zip(texts, found, strict=True))
    assert found[[name for name, _ in texts].index("BSD-2-Clause")] == ["BSD", "BSD-2-Clause"]
