"""Streaming jobs that update results incrementally as files arrive.

Each run processes all files that have arrived since the last run with the same ``output_dir`` and returns
the current result. No job uses a watermark, because reviews can arrive months late and must still be included.
"""
