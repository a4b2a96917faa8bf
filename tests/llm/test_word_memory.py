from raidlens.llm import near_dedup, quality


def test_words_of_an_ended_job_are_not_kept_beside_the_next():
    quality.ngrams("one two three")
    assert len(quality._words()) == 3
    near_dedup.shingles(b"four five")
    near_dedup.shingles(b"five six")
    assert len(near_dedup._words()) == 3 and not quality._words()
