"""Pages, chat turns and vector search: odd markup, given roles, repeated ids, and enumeration of small cases."""

import itertools
import random

import numpy as np

from survey_mart.llm import chat, main_text, top_k

# Made-up pages.
STORY = "<p>One long sentence, with parts, stands here.<p>And another one, as long, stands here."
PLAIN = "One long sentence, with parts, stands here. And another one, as long, stands here."


def page(body):
    return f"<html><body><nav><a href=/>Home</a></nav>{body}<footer>(c) us</footer></body></html>"


def test_elements_within_a_line_do_not_split_words():
    html = page("<article><p><span>Hel</span>lo <span>World</span>, f<ins>in</ins>e<img src=x>ly <label>do</label>ne: "
                f"<math><mi>x</mi><mo>+</mo><mn>1</mn></math></p>{STORY}</article>")
    assert main_text.extract(html, []) == f"Hello World, finely done: x+1 {PLAIN}"


def test_title_above_the_text_stays_and_comments_go():
    assert main_text.extract(page(f"<div><h1>The <b>title</b></h1><div class=content>{STORY}</div></div>"), []) == f"The title {PLAIN}"
    comments = "<div class=comments><div class=post><p>Nice one, thanks, really.</p></div><article>Me too.</article></div>"
    assert main_text.extract(page(f"<article><h1>T</h1>{STORY}</article>{comments}"), []) == f"T {PLAIN}"
    assert main_text.extract(f"<body class='single comments-open'><main><h1>T</h1>{STORY}{comments}</main>", []) == f"T {PLAIN}"


def test_labelling_equals_enumeration_on_small_trees():
    rng = np.random.default_rng(5)
    for html in ("<div><p>a</p><p>b<i>c</i></p></div><ul><li>d<li>e</ul>", "<div><div><div>x</div>y</div><p>z</div>w"):
        found = main_text.Page(html)
        for _ in range(25):
            chance = rng.uniform(0.05, 0.95, len(found.tags))
            best, want = -np.inf, None
            for states in itertools.product(("around", "in", "out"), repeat=len(found.tags)):
                above = [states[p] if p >= 0 else "around" for p in found.parents]
                if states[0] == "out" or any((a, s) in (("in", "around"), ("out", "around"), ("out", "in"))
                                             for a, s in zip(above, states)):
                    continue
                value = sum(np.log(c if s == "in" else 1 - c) for c, s in zip(chance, states))
                if value > best + 1e-12:
                    best, want = value, [s == "in" for s in states]
            assert main_text.label(found, chance) == want


def test_given_roles_and_their_texts_stay(spark):
    # Made-up conversations.
    usual = [("user", "What is this?"), ("assistant", "A long answer that explains what it is. " * 5)]
    rows = [(c, t, *usual[t]) for c in range(20) for t in range(2)]
    odd = [(50, 0, "user", "Which is right?\nA: three\nB: four"), (50, 1, "assistant", "Answer: four"),
           (50, 2, "user", "Instructions: fold the paper"), (51, 0, "system", "hm?"), (51, 1, "system", "hm?"), (51, 2, "tool", "User: x")]
    turns = spark.createDataFrame(rows + odd, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn, r.part): (r.role, r.text) for r in chat.rendered_turns(turns, chat.learn(turns)).collect()}
    assert len(found) == len(rows + odd)
    assert all(found[c, t, 0] == (role, f"<|{role}|>\n{text.strip()}\n<|end|>\n") for c, t, role, text in rows + odd)


def test_role_paths_equal_enumeration():
    rng = random.Random(3)
    table = lambda *shape: np.log(np.random.default_rng(rng.randrange(99)).dirichlet(np.ones(shape[-1]), shape[:-1]))
    texts = ["Hm?", "User: so\nand so", "Bot: yes\nTool: 3", "A long line that says much more than others do. ", "a\nb"]
    for _ in range(20):
        model = chat.Model(table(4), table(4, 4), table(4, chat.LOOKS))
        turns = [(rng.choice([None, None, "user", "tool"]), rng.choice(texts)) for _ in range(3)]
        found = chat.lines(*zip(*turns))
        steps = list(chat.evidence(found, model))
        def value(path):
            total = model.start[path[0]] + steps[0][0][path[0]]
            return total + sum(seen[b] + follow[a, b] for (seen, follow), a, b in zip(steps[1:], path, path[1:]))
        best = max(itertools.product(range(4), repeat=len(found)), key=value)
        assert np.isclose(value(chat.viterbi(found, model)), value(best))


def test_rows_that_share_an_id_are_all_searched(spark):
    rng = np.random.default_rng(8)
    rows = [(k % 150, rng.integers(-3, 4, 5).astype(float).tolist()) for k in range(200)] + [(100, [1.0, 0.0, 0.0, 0.0, 0.0])] * 2
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.top_k(top_k.integer_vectors(frame), k=4, row_block=64).collect()
    want = []
    for q, (query_id, query) in enumerate(rows):
        if query_id % 100 == 0:
            scores = sorted((-int(np.dot(np.multiply(query, 1024), np.multiply(v, 1024))), i) for k, (i, v) in enumerate(rows) if k != q)
            want += [(query_id, n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(want)
