"""Plans: the build wired from sources to the ranked table, and the staged jobs."""

from stayrank.plans.pipeline import HotelBuild

__all__ = ["HotelBuild"]
