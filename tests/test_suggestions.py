"""Word suggestions against comparing every typed word with every other."""

import re
import unicodedata
from collections import defaultdict

from fieldcatalog.functions.text import fold_ascii_text
from fieldcatalog.operators.suggestions import suggest_words


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(typed, dictionary):
    out = {}
    forms = {w: fold_ascii_text(w) for w in dictionary if fold_ascii_text(w)}
    for word, n in typed.items():
        mine = fold_ascii_text(word)
        if mine and not any(word in w for w in forms):
            best = min(((distance(mine, f), -dictionary[w], w) for w, f in forms.items()), default=(99**9, 0, None))
            out[word] = (n, best[2], best[0]) if best[0] <= len(mine) / 3 else (n, None, None)
    return out


def terms(text):
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text or "").lower())


def test_made_up_words(spark):
    # Typed words made up for the test: short, long, accented, with edits at every place.
    dictionary = {"crédito": 3, "credits": 9, "saldo": 2, "salto": 2, "ab": 1, "x": 1, "operaciones": 5, "日": 4, "abcdefghijklmnopqrst": 1}
    typed = ["credito", "credit", "kredit", "salxo", "zz", "ac", "y", "peraciones", "oporaciomes", "operacionesxyz", "xxbcdefgxijklmxopqrsxt", "日本", "saldó", "bcd", "ció"]
    frame = lambda rows, names: spark.createDataFrame(rows, names)
    found = suggest_words(frame([(w, 1) for w in typed], "word string, n_requests long"), frame(list(dictionary.items()), "word string, n long"))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == expected(dict.fromkeys(typed, 1), dictionary)
    assert suggest_words(frame([], "word string, n_requests long"), frame([], "word string, n long")).count() == 0
