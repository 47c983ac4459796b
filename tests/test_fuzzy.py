import random

from loadline.operators.fuzzy import near_names, normalise_name, segment_keys
from loadline.plans.tables import resolve_names


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def mutate(rnd, s, k):
    for _ in range(k):
        op = rnd.choice("ids")
        p = rnd.randint(0, len(s))
        if op == "i":
            s = s[:p] + rnd.choice("abcé ") + s[p:]
        elif op == "d" and s:
            s = s[:p] + s[p + 1:]
        elif s:
            s = s[:p] + rnd.choice("abxé") + s[p + 1:]
    return s


def test_near_names_finds_every_pair_within_two(spark):
    rnd = random.Random(11)
    refs = ["".join(rnd.choice("abcde ") for _ in range(rnd.randint(0, 9))) for _ in range(120)]
    refs += ["a", "ab", "", "abcabcabc"]
    probes = [mutate(rnd, rnd.choice(refs), rnd.randint(0, 3)) for _ in range(200)] + ["", "x"]
    got = {
        (r["p"], r["r"]): r["distance"]
        for r in near_names(
            spark.createDataFrame([(p,) for p in probes], "p string"), "p",
            spark.createDataFrame([(r,) for r in refs], "r string"), "r", 2,
        ).collect()
    }
    want = {(p, r): lev(p, r) for p in set(probes) for r in set(refs) if lev(p, r) <= 2}
    assert got == want


def test_resolve_names_candidates_and_normalisation(spark):
    # Made-up player names for the test.
    players = spark.createDataFrame(
        [(1, "Jon Smith"), (2, "Joan Smith"), (3, "Ana  Lopez"), (4, "Zoë Bauer"), (5, None)],
        "player_id bigint, name string",
    )
    raw = spark.createDataFrame(
        [("  JON   smith ",), ("Jonn Smith",), ("Ana Lopes",), ("Zoë Bauer",),
         ("Totally Different",), (None,), ("Jon Smith",), ("Jon Smith",)],
        "raw_name string",
    )
    out = {r["raw_name"]: r for r in resolve_names(raw, players).collect()}
    assert set(out) == {"  JON   smith ", "Jonn Smith", "Ana Lopes", "Zoë Bauer",
                        "Totally Different", "Jon Smith"}
    assert out["  JON   smith "]["resolved_id"] == 1 and out["  JON   smith "]["distance"] == 0
    # One edit from both Jon Smith and Joan Smith: two candidates, unresolved.
    assert out["Jonn Smith"]["candidates"] == [1, 2]
    assert out["Jonn Smith"]["resolved_id"] is None and out["Jonn Smith"]["distance"] == 1
    assert out["Ana Lopes"]["resolved_id"] == 3 and out["Ana Lopes"]["distance"] == 1
    assert out["Zoë Bauer"]["resolved_id"] == 4 and out["Zoë Bauer"]["distance"] == 0
    far = out["Totally Different"]
    assert far["candidates"] == [] and far["distance"] is None and far["resolved_id"] is None
    assert normalise_name("  A\tB  ") == "a b"


def test_a_common_segment_brings_no_candidates(spark):
    # Made-up names of one length, all with the same first name.
    rnd = random.Random(3)
    names = sorted({"maria " + "".join(rnd.choice("abcdefghij") for _ in range(10)) for _ in range(300)})
    keys = segment_keys(spark.createDataFrame([(n,) for n in names], "r string"), "r", 2).collect()
    assert len(keys) == 3 * len(names) and not [k for k in keys if k.text == "mari"]
