__all__ = [
]
