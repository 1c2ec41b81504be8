"""Batches of player lines, the log of a load, and malformed pages. All rows are made up."""

import glob
import tempfile

from courtside.jobs.ingest import open_warehouse
from courtside.plans import changes
from courtside.sources.pages import matchup
from courtside.sources.tables import League

from helpers import line, tables_dir

GAMES = [(1, "2020-21", 1, 1, 2), (2, "2020-21", 2, 2, 1), (3, "2021-22", 1, 1, 2)]


def stored_files(wh):
    return {f: open(f, "rb").read() for f in glob.glob(f"{wh.path('game_stats')}/**/*.parquet",
                                                       recursive=True)}


def test_the_log_of_a_load_names_what_changed(spark):
    folder = tables_dir("sf0.001")
    t = League(spark, folder)
    wh = open_warehouse(spark, folder)
    key = ["season", "game", "player_id"]

    def lines():
        games = wh.table("game_list").withColumnRenamed("id", "game_id")
        return {tuple(r[k] for k in key): r.asDict() for r in
                wh.table("game_stats").join(games, "game_id").collect()}

    before = lines()
    log = {tuple(r[k] for k in key): tuple(r)[3:] for r in changes.ingest_with_log(
        wh, t.game_pages, t.boxscores, t.season_calendar).collect()}
    want = {}
    for at, now in lines().items():
        old = before.get(at)
        differing = [c for c in changes.COMPARED if old and old[c] != now[c]]
        if old is None or differing:
            want[at] = ("changed" if old else "added", differing, old and old["points"],
                        now["points"])
    assert log == want and log
    again = changes.ingest_with_log(wh, t.game_pages, t.boxscores, t.season_calendar)
    assert again.isEmpty()


def test_marks_without_sense_do_not_stop_a_page():
    block = ('<div class="align-self-center col-12 text-{} col-lg-7"><h6 class="pb-0 mb-0 mt-2 fs14">'
             "\n {} </h6></div>")
    teams = block.format("left", "A&amp;<b>B</b>") + block.format("right", "C")
    for odd in ("", "<![ x>", "<![CDATA[ a ]]>", "<!-- > <div", "<a b='c>", "</>", "<?x?>", "< 3",
                "<script>if (a</b) '<div>'</script>", "<!doctype html>"):
        assert matchup(odd + "<p>" + teams) == ("A&B", "C") or odd in ("<!-- > <div", "<a b='c>"), odd
    assert matchup(teams + "<div class='x") == ("A&B", "C")
    assert matchup("<!-- " + teams + " -->") == (None, None)
