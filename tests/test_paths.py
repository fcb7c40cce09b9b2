import datetime

import pytest
from lexicount.plans.jobs import bucketed_word_count

JOBS = ("ranked_count", "plain_count", "bucket_count")


@pytest.mark.parametrize("folder", ["my dir", "plain"])
@pytest.mark.parametrize("target", ["{0}", "file:{0}/sub", "{0}/../{1}/./sub", "{0}/.."])
def test_unsafe_targets_leave_every_file_intact(spark, tmp_path, folder, target):
    source = tmp_path / folder
    (source / "sub").mkdir(parents=True)
    (source / "a.txt").write_text("one two\n")
    (source / "sub" / "b.txt").write_text("three\n")
    lines = spark.read.text(str(source / "a.txt")).withColumnRenamed("value", "line")
    output = target.format(source, folder)
    for inputs, given in ((str(source), None), (None, lines)):
        if given is None or not target.endswith("sub"):
            with pytest.raises(ValueError):
                bucketed_word_count(spark, inputs, output, lines=given)
    assert (source / "a.txt").read_text() == "one two\n"
    assert (source / "sub" / "b.txt").read_text() == "three\n"
