"""Entity resolution for customers who appear in the CRM under multiple ids."""
