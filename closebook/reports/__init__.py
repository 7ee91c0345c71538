"""The three monthly finance reports, and the jobs that run, rebuild, refresh and export them."""
