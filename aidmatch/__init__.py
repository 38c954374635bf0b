"""Match requests for help with offers of help, in batch or streaming mode."""

__version__ = "0.1.0"
