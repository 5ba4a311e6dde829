"""Inputs and outputs: table readers, the document decoder and document files."""
