"""Jobs without reference SQL, checked against brute-force evaluations."""

import collections
from fieldcatalog.plans import export_jobs as X
from fieldcatalog.sources.tables import read_table
from tests import repair_reference as ref


def _stretch_summary(raw):
    summary = collections.defaultdict(lambda: [0, 0, 0, 0])
    rejects = []
    for f, lines in ref.stretches(raw):
        text = "".join(v for _, v in lines)
        n = len(text.split("~"))
        s = summary[f]
        s[0] += 1
        if n % 56 == 0:
            s[1] += n // 56
            s[3] += len(lines) > 1
        else:
            s[2] += 1
            rejects.append((f, lines[0][0], len(lines), n, text[:200]))
    return summary, rejects


def test_export_summary_and_reject_report_match_python(spark, sf_medium):
    raw = [tuple(r) for r in read_table(spark, sf_medium, "export_lines").select("file", "line_no", "value").collect()]
    summary, rejects = _stretch_summary(raw)
    want = sorted((f, len(rows), *summary[f]) for f, rows in ref.by_file(raw).items())
    assert sorted(tuple(r) for r in X.export_file_summary_job(spark, sf_medium).collect()) == want
    assert sorted(tuple(r) for r in X.reject_report_job(spark, sf_medium).collect()) == sorted(rejects)
