"""Structured Streaming forms of the refresh jobs: file streams, micro-batch merges and checkpoints."""
