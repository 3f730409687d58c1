"""Extractive summaries against a brute-force version, and model backends."""

import datetime as dt
import json
import random
import re


from chatdigest.operators import summarize as sm

WORD = re.compile(r"[^\W\d_]{4,}")


def brute_summary(chat):
    bags = [set(w.lower() for w in WORD.findall(c or "")) for _, c, _ in chat]
    weight = {}
    for bag in bags:
        for w in bag:
            weight[w] = weight.get(w, 0) + 1
    scored = [((1000 * sum(weight[w] for w in bag)) // len(bag), i) for i, bag in enumerate(bags) if bag]

    def tie_key(item):
        score, i = item
        date = chat[i][2]
        return (-score, 0 if date is not None else 1, -(date.timestamp() if date else 0), i)

    best = sorted(scored, key=tie_key)[:2]
    chosen = sorted((i for _, i in best), key=lambda i: (chat[i][2] is not None, chat[i][2] or dt.datetime.min, -i))
    return "\n".join(chat[i][1] for i in chosen)


VOCAB = ["release", "friday", "deploy", "Deploy", "ticket", "meeting", "merge", "ok", "the", "bug", "über", "日本語です"]


def random_chat(rnd):
    # Made-up chat turns for the test, drawn from a small invented vocabulary.
    chat = []
    for _ in range(rnd.randrange(0, 9)):
        if rnd.random() < 0.1:
            content = None
        else:
            content = " ".join(rnd.choice(VOCAB) for _ in range(rnd.randrange(0, 6)))
        date = None if rnd.random() < 0.15 else dt.datetime(2024, 1, 1, 9, rnd.randrange(0, 3))
        chat.append(("a#0001", content, date))
    return chat


def test_extractive_matches_brute_force(spark):
    rnd = random.Random(7)
    chats = [random_chat(rnd) for _ in range(150)]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(chats)],
                               "k int, chat array<struct<author:string,content:string,date:timestamp>>")
    got = {r["k"]: r["summary"] for r in sm.extractive_summaries(df, ["k"]).collect()}
    assert got == {i: brute_summary(c) for i, c in enumerate(chats)}


class FlakyClient(sm.CompletionClient):
    """Fails every prompt containing 'boom'; fails 'retry' prompts on the first try."""

    seen: dict = {}

    def complete(self, prompts, params):
        assert params["temperature"] == 0.7 and params["max_tokens"] == 256
        out = []
        for p in prompts:
            count = FlakyClient.seen.get(p, 0) + 1
            FlakyClient.seen[p] = count
            if "boom" in p:
                out.append(RuntimeError("service unavailable"))
            elif "retry" in p and count == 1:
                out.append(TimeoutError("timed out"))
            elif "empty" in p:
                out.append(json.dumps({"choices": []}))
            else:
                out.append(json.dumps({"choices": [{"text": "\n\n" + p.upper() + " ", "index": 0}]}))
        return out


def test_fallback_affects_only_failing_rows(spark):
    # Made-up prompts for the test; the words steer the fake client's failures.
    prompts = spark.createDataFrame([("1", "fine"), ("2", "boom"), ("3", "retry me"), ("4", "empty"), ("5", "x" * 50)],
                                    "k string, prompt string")
    backend = sm.Backend(factory=FlakyClient, retry_wait_seconds=0.0)
    got = {r["k"]: (r["status"], r["summary"]) for r in
           sm.summarize_with_fallback(prompts, "k", backend, budget=40, fallback="FALLBACK").collect()}
    assert got == {"1": ("ok", "FINE"), "2": ("backend_error", "FALLBACK"), "3": ("ok", "RETRY ME"),
                   "4": ("backend_error", "FALLBACK"), "5": ("too_long", "FALLBACK")}


def test_chunked_summaries_finish(spark, tmp_path):
    rnd = random.Random(3)
    chat = [("a#0001", " ".join(rnd.choice(VOCAB) for _ in range(30)), dt.datetime(2024, 1, 1, 9, m)) for m in range(40)]
    df = spark.createDataFrame([("long", chat), ("short", chat[:2]), ("none", [])],
                               "k string, chat array<struct<author:string,content:string,date:timestamp>>")
    out = {r["k"]: r for r in sm.chunked_summaries(df, "k", sm.local_backend(), 1500, str(tmp_path)).collect()}
    assert out["long"]["status"] == "ok" and out["long"]["rounds"] >= 2
    assert out["short"]["rounds"] == 1 and out["none"]["status"] == "ok"


def test_local_client_answers_in_completion_shape():
    # Made-up transcript prompt for the test.
    prompt = ("[2024-01-01 09:00:02]ann#1: deploy friday release\n"
              "[2024-01-01 09:00:01]bob#2: release notes ready\n"
              "[2024-01-01 09:00:00]cy#3: ok\nTl;Dr:")
    body = json.loads(sm.LocalExtractiveClient().complete([prompt], sm.DEFAULT_PARAMS)[0])
    text = body["choices"][0]["text"].strip()
    assert text.split("\n") == ["release notes ready", "deploy friday release"]
    assert body["usage"]["total_tokens"] == body["usage"]["prompt_tokens"] + body["usage"]["completion_tokens"]
