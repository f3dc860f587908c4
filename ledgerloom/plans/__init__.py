"""End-to-end load pipelines: build the models in dependency order, run their checks and raise alerts."""
