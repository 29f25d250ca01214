"""Pseudonyms: compared with a plain version over whole tables, and kept when posts are added."""

from __future__ import annotations

import re

import pytest

from postlens.operators import pseudonyms
from postlens.schema import POST_SCHEMA
from postlens.sources.tables import read_posts
from tests.conftest import posts_from_dicts

SECRET = b"made up for this test"


def shown_by_account(posts, written):
    """The pseudonyms that each account got, and each pseudonym's accounts, found row by row."""
    beside = {}
    for row in posts:
        for who in [row["user"], *(row["userMentionEntities"] or [])]:
            if who and who["screenName"] is not None and who["id"] is not None:
                name = who["screenName"].lower()
                beside[name] = min(who["id"], beside.get(name, who["id"]))
    found = set()
    for old, new in zip(posts, written):
        if old["user"] and old["user"]["id"] is not None:
            found.add((old["user"]["id"], new["user"]["screenName"]))
        assert (old["userMentionEntities"] is None) == (new["userMentionEntities"] is None)
        for a, b in zip(old["userMentionEntities"] or [], new["userMentionEntities"] or [], strict=True):
            assert (a["id"] is None) == (b["screenName"] is None) and b["id"] is None
            found |= {(a["id"], b["screenName"])} if a["id"] is not None else set()
        pattern = re.compile("@([A-Za-z0-9_]+)")
        assert (old["text"] is None) == (new["text"] is None)
        before, after = pattern.split(old["text"] or ""), pattern.split(new["text"] or "")
        assert before[::2] == after[::2]
        found |= {(beside.get(a.lower(), a.lower()), b) for a, b in zip(before[1::2], after[1::2], strict=True)}
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_account_has_one_pseudonym(spark, data_root, scratch, folder):
    posts = read_posts(spark, f"{data_root}/{folder}").select(*POST_SCHEMA.names)
    # Other columns stay, so both sides can be put in the same order by them and the text without names.
    written = pseudonyms.pseudonymised_archive(posts, SECRET, f"{scratch}/archive", f"{scratch}/accounts").collect()

    def place(row):
        plain = re.sub("@[A-Za-z0-9_]+", "@", row["text"] or "")
        return repr((row["id"], row["received_at"], row["run_id"], row["createdAt"], row["retweetCount"], row["favoriteCount"], plain, row["user"] and row["user"]["followersCount"]))

    old, new = sorted(posts.collect(), key=place), sorted(written, key=place)
    assert [place(r) for r in old] == [place(r) for r in new]
    found = shown_by_account(old, new)
    assert len({a for a, _ in found}) == len({p for _, p in found}) == len(found) > 10
    assert all(re.fullmatch("[A-Za-z0-9_]+", p) for _, p in found)
    assert all(r["user"] is None or r["user"]["id"] is r["user"]["name"] is r["user"]["location"] is None for r in new)


def test_pseudonyms_stay_when_posts_are_added(spark, scratch):
    first = [{"id": 1, "text": "hi @Ana and @bo@ana!", "user": {"id": 7, "screenName": "cy"}}, {"id": 2, "text": None}]
    # Ana, known by name only, turns up with an id; so does another account that took the same name.
    later = [{"id": 3, "text": "@cy @ANA", "user": {"id": 5, "screenName": "ana"}}, {"id": 4, "text": "@ana", "user": {"id": 6, "screenName": "ana"}}]
    a = pseudonyms.pseudonymised_archive(posts_from_dicts(spark, first), SECRET, f"{scratch}/a", f"{scratch}/a-accounts")
    known = spark.read.parquet(f"{scratch}/a-accounts")
    b = pseudonyms.pseudonymised_archive(posts_from_dicts(spark, later), SECRET, f"{scratch}/b", f"{scratch}/b-accounts", known)
    a, b = ({r["id"]: r for r in df.collect()} for df in (a, b))
    ana, cy = re.findall("@(\\w+)", a[1]["text"])[0], a[1]["user"]["screenName"]
    assert re.fullmatch(f"hi @{ana} and @u\\w+@{ana}!", a[1]["text"])
    assert b[3]["text"] == f"@{cy} @{ana}" and b[4]["text"] == f"@{ana}"
    assert b[3]["user"]["screenName"] == ana != b[4]["user"]["screenName"]
    again = pseudonyms.account_pseudonyms(posts_from_dicts(spark, later), SECRET, spark.read.parquet(f"{scratch}/b-accounts"))
    assert sorted(again.collect()) == sorted(spark.read.parquet(f"{scratch}/b-accounts").collect())
