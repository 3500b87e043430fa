import random

from fieldcatalog.llm.edit_distance import closest_match, within


def table(a, b, anywhere):
    """Last row of the plain edit-distance table."""
    row = [0 if anywhere else k for k in range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row


def test_closest_match():
    rng = random.Random(1)
    for _ in range(2000):
        a, b = "".join(rng.choices("abc", k=rng.randrange(1, 12))), "".join(rng.choices("abc", k=rng.randrange(25)))
        row = table(a, b, True)
        assert closest_match(a, b) == (min(row), row.index(min(row)))


def test_pairs_within():
    rng = random.Random(2)
    for most in (1, 2, 3):
        left = ["".join(rng.choices("abcdé", k=rng.randrange(18))) for _ in range(3000)]
        right = []
        for text in left:
            b = list(text)
            for _ in range(rng.randrange(5)):
                k = rng.randrange(len(b) + 1)
                b[k : k + rng.randrange(2)] = rng.choices("abcdé", k=rng.randrange(2))
            right.append("".join(b))
        assert within(left, right, most).tolist() == [table(a, b, False)[-1] <= most for a, b in zip(left, right)]
