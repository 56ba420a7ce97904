"""DataFrame-to-DataFrame functions for each layer: staging, models, marts, reports, histories."""
