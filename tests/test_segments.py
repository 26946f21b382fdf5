"""Theatres grouped by their audience."""

import numpy as np
import pytest

from taquilla.plans import segments
from taquilla.sources.star import read_star


@pytest.fixture(scope="module")
def star(spark, sf001):
    return read_star(spark, sf001)


def test_shares_of_each_kind_sum_to_one(star):
    profiles, names = segments.audience_profiles(star)
    types = np.array([n.startswith("tipo: ") for n in names])
    shares = np.array([r.perfil for r in profiles.collect()])
    assert np.allclose(shares[:, types].sum(axis=1), 1) and np.allclose(shares[:, ~types].sum(axis=1), 1)


def test_each_theatre_is_in_its_nearest_segment(star):
    theatres, means = segments.segment_theatres(star)
    segment = {r.id_teatro: r.segmento for r in theatres.collect()}
    profiles, names = segments.audience_profiles(star)
    rows = profiles.collect()
    points, own = np.array([r.perfil for r in rows]), np.array([segment[r.id_teatro] for r in rows])
    assert len(segment) == len(rows) and set(own) == {1, 2, 3, 4, 5}
    centres = np.array([points[own == s].mean(axis=0) for s in range(1, 6)])
    distance = ((points[:, None] - centres) ** 2).sum(axis=2)
    nearest = distance[np.arange(len(own)), own - 1]
    assert (nearest <= distance.min(axis=1) + 1e-6).all()
    assert nearest.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    for r in means.collect():
        assert r.teatros == (own == r.segmento).sum() and np.allclose([r.perfil[n] for n in names], centres[r.segmento - 1])
    assert {r.id_teatro: r.segmento for r in segments.segment_theatres(star)[0].collect()} == segment


@pytest.mark.parametrize("theatres", [0, 1, 3])
def test_few_theatres_give_few_segments(star, theatres):
    ids = [r.id_teatro for r in star.fact.select("id_teatro").distinct().orderBy("id_teatro").limit(theatres).collect()]
    few = star.with_tables(fact_ventas_boletos=star.fact.where(star.fact.id_teatro.isin(ids)))
    found, means = segments.segment_theatres(few)
    assert sorted(r.segmento for r in found.collect()) == list(range(1, theatres + 1)) and means.count() == theatres
