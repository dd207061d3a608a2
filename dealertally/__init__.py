"""Dealer commission reporting, invoicing and payment runs on PySpark."""

from dealertally.run import Run
from dealertally.session import build_session
from dealertally.settings import Settings
from dealertally.sources.scratch import Lifetime

__all__ = ["Lifetime", "Run", "Settings", "build_session"]
