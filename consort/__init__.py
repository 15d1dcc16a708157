"""Consort: distance over time between the SIMs of a maritime subscription group."""

from consort.settings import ReportSettings

__all__ = ["ReportSettings"]
