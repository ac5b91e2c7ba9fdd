"""Business analytics for retention, revenue, outreach, demand, attendance and stylists."""
