"""End-to-end plans: cleaning, the daily reports, the sliding-window results and the daily batch."""
