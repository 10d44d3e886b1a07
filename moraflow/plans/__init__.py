"""Plans: warehouse layout, load pipelines, reports, and the job functions
that run them over a folder of warehouse tables."""
