"""Saved response files read into the fetch-table shapes (files made up for the test)."""

import os
import tempfile

from courtside.plans import documents as docs
from courtside.sources.saved_files import saved_boxscores, saved_game_pages, saved_season_pages


def test_saved_files_round_trip(spark):
    root = tempfile.mkdtemp(prefix="courtside-files-")
    for sub in ("pages", "boxes", "seasons"):
        os.makedirs(os.path.join(root, sub))
    html = ('<div class="col-lg-7 col-12 text-left align-self-center"><h6 class="pb-0 mb-0 mt-2 '
            'fs14">Home</h6></div><div class="col-lg-7 col-12 text-right align-self-center">'
            '<h6 class="pb-0 mb-0 mt-2 fs14">Away</h6></div>')
    with open(os.path.join(root, "pages", "74.v1.html"), "w", encoding="utf-8") as fh:
        fh.write(html)
    with open(os.path.join(root, "boxes", "74.json"), "w", encoding="utf-8") as fh:
        fh.write('{"data": {"home": [], "away": []}}')
    with open(os.path.join(root, "seasons", "2021-22_6.html"), "w", encoding="utf-8") as fh:
        fh.write("<html></html>")
    pages = saved_game_pages(spark, os.path.join(root, "pages"))
    row = docs.game_page_matchups(pages).collect()[0]
    assert (row.source_id, row.home_team, row.away_team) == (74, "Home", "Away")
    box = saved_boxscores(spark, os.path.join(root, "boxes")).collect()[0]
    assert box.source_id == 74 and box.body.startswith('{"data"')
    season = saved_season_pages(spark, os.path.join(root, "seasons")).collect()[0]
    assert (season.season, season.page_no) == ("2021-22", 6)
