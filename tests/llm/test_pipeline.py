"""The corpus preparation from documents to token ids on made-up texts."""

import random

import corpus_pipeline


def test_all_stages_take_effect(spark, table):
    rng = random.Random(12)
    say = lambda n=80: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))
    passage = say(20)
    texts = {i: say() for i in range(30)} | {100: "too short", 101: None, 103: f"{say()} {passage} {say(20)}", 104: f"{say()} password: hunter22x"}
    texts[102] = texts[3]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    table("documents", [(i, t, "en", "s", len(t or "")) for i, t in texts.items()], schema)
    table("labels", [(i, 1, 0) for i in range(10)], "doc_id bigint, quality int, toxic int")
    root = table("benchmark", [("b", passage)], "item_id string, text string")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(kept) == set(range(30)) | {104}
    assert "hunter22x" not in kept[104].text and "[SECRET]" in kept[104].text
    ids = next(v for v in kept[0] if isinstance(v, list))
    assert len(ids) > 80
