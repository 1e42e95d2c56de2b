"""The data products: staging, entities, facts, reports and refresh jobs."""
