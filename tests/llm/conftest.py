from ..conftest import spark

__all__ = ["spark"]
