"""Item jobs: view counts, rankings and purchase funnels."""
