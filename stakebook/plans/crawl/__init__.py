"""Web crawling: fetch pages, discover file links and download archives."""
