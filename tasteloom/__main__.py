from tasteloom.cli import main

main()
